-- (machine, ts) pairs with more than one reading, exact repeats told from conflicts.
WITH clean AS (
  SELECT id, equipment_id, ts,
         CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS t, CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS v, CASE WHEN isnan(rpm) THEN NULL ELSE rpm END AS r, CASE WHEN isnan(power_kw) THEN NULL ELSE power_kw END AS p, CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pr
  FROM sensor_readings
), g AS (
  SELECT equipment_id, ts, count(*) AS n_rows,
         count(DISTINCT (t, v, r, p, pr)) AS n_distinct_values,
         list(id ORDER BY id) AS ids
  FROM clean GROUP BY equipment_id, ts HAVING count(*) > 1
)
SELECT equipment_id, ts, n_rows, n_distinct_values, n_distinct_values > 1 AS conflict, ids FROM g
