WITH {trials},
planned AS (
    SELECT run_id, unnest(range(30)) AS trial, min(loss) AS loss_to_beat
    FROM trials JOIN tracked_runs USING (run_id)
    WHERE run_status IN ('KILLED', 'FAILED')
    GROUP BY run_id
)
SELECT run_id, trial, if(trials.trial IS NULL, 'absent', 'unusable') AS reason, loss_to_beat
FROM planned LEFT JOIN trials USING (run_id, trial)
WHERE loss IS NULL
