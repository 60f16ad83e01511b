-- Per machine and parameter: has the sensor, ever shows a non-zero value, value count.
WITH long AS (
  SELECT equipment_id, param,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM (
    SELECT equipment_id, 'temperature' AS param, temperature AS value FROM sensor_readings
    UNION ALL SELECT equipment_id, 'vibration', vibration FROM sensor_readings
    UNION ALL SELECT equipment_id, 'rpm', rpm FROM sensor_readings
    UNION ALL SELECT equipment_id, 'power_kw', power_kw FROM sensor_readings
    UNION ALL SELECT equipment_id, 'pressure', pressure FROM sensor_readings
  )
)
SELECT equipment_id, param,
       bool_or(v IS NOT NULL) AND bool_or(v IS NULL OR v <> 0) AS available,
       coalesce(bool_or(v IS NOT NULL AND v <> 0), false) AS has_signal,
       count(v) AS n_values
FROM long GROUP BY equipment_id, param
