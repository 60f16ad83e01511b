-- Temperatures above 1.5 x the mean of the machine's last six readings (itself included).
WITH clean AS (
  SELECT id, equipment_id, ts,
         CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature
  FROM sensor_readings
), w AS (
  SELECT *, avg(temperature) OVER (PARTITION BY equipment_id ORDER BY ts, id
                                   ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS moving_avg
  FROM clean
)
SELECT id, equipment_id, ts, temperature, moving_avg, temperature / moving_avg AS ratio
FROM w WHERE temperature IS NOT NULL AND temperature > 1.5 * moving_avg
