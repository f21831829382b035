"""Generate a deliberately corrupted copy of a data directory for edge-case tests.

Random values are set to null, extreme values are injected, a third of each log table is one
duplicated row, and every table is shuffled and split into several part files.
"""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ridespan.plans.data_folder import ALL_MONTHS
from ridespan.sources.trips import DROPOFF, PICKUP
from tests.helpers import INF, NAN

_NON_NULLABLE_COLUMNS = {
    "prediction_log": {"model_name", "model_version"},
    "tracked_runs": {"run_id", "experiment", "run_status"},
    "run_params": {"run_id", "param_name", "param_value"},
    "run_metrics": {"run_id", "metric_name", "step", "logged_at"},
    "search_trials": {"run_id", "trial"},
    "model_versions": {"model_name", "model_version"},
    **{f"trips_{month.replace('-', '_')}": set() for month in ALL_MONTHS},
}
_KEYED_TABLES = {"tracked_runs", "search_trials", "model_versions"}

_EDGE_CASE_TIMESTAMPS = [
    (datetime(2023, 3, 12, 1, 50), datetime(2023, 3, 12, 2, 20, 0, 500_000)),
    (datetime(2023, 3, 12, 2, 45), datetime(2023, 3, 12, 3, 5)),
    (datetime(2023, 11, 5, 1, 40), datetime(2023, 11, 5, 2, 10)),
    (datetime(1969, 12, 31, 23, 55), datetime(1970, 1, 1, 0, 7)),
    (datetime(2098, 9, 11, 2, 23), datetime(2098, 9, 11, 2, 52)),
    (datetime(2024, 1, 6), datetime(2024, 1, 6, 0, 0, 0, 6_000)),
    (datetime(2024, 1, 6), datetime(2024, 1, 6, 0, 0, 0, 6_001)),
]


def _get_edge_case_overrides(table_name, rows):
    """Return the column overrides to inject into a table, one dict per affected row."""
    if table_name == "search_trials":
        numeric_values = [[], None, [None], [NAN], [INF], [3e9], [-7.9], [449.9, 1.0]]
        choice_indices = [[], None, [None], [-1], [3], [2**40], [2], [1, 0]]
        return [
            {
                "vals": {
                    **rows[0]["vals"],
                    "iterations": value,
                    "depth": index,
                    "grow_policy": index,
                }
            }
            for value, index in zip(numeric_values, choice_indices)
        ]
    if table_name == "run_metrics":
        return [{"metric_value": value} for value in (NAN, INF, -INF)] + [
            {"step": 10**7}
        ]
    if PICKUP in rows[0]:
        return [
            {PICKUP: pickup, DROPOFF: dropoff}
            for pickup, dropoff in _EDGE_CASE_TIMESTAMPS
        ]
    return []


def write_edge_case_tables(source_dir, target_dir):
    rng = random.Random(7)
    for table_name, non_nullable in _NON_NULLABLE_COLUMNS.items():
        source = pq.read_table(f"{source_dir}/{table_name}.parquet")
        rows = source.to_pylist()
        edge_cases = _get_edge_case_overrides(table_name, rows)
        for row in rows:
            row.update(
                {
                    key: None
                    for key in row
                    if key not in non_nullable and rng.random() < 0.04
                }
            )
        for row, overrides in zip(rng.sample(rows, len(edge_cases)), edge_cases):
            row.update(overrides)
        if table_name not in _KEYED_TABLES:
            complete_row = next(row for row in rows if None not in row.values())
            rows += [complete_row] * (len(rows) // 2)
        rng.shuffle(rows)

        table_dir = Path(target_dir) / f"{table_name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            part_table = pa.Table.from_pylist(rows[part::3], source.schema)
            pq.write_table(part_table, table_dir / f"part-{part}.parquet")
