WITH {scored}
SELECT model_name,
       model_version,
       (row_number() OVER (
           PARTITION BY model_name, model_version
           ORDER BY abs(residual) DESC, tpep_pickup_datetime, tpep_dropoff_datetime, predicted,
                    pulocationid NULLS LAST, dolocationid NULLS LAST
       ))::INT AS place,
       tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       actual, predicted, residual
FROM scored
QUALIFY place <= 10
