-- Mean and maximum of each measure per machine and day, NaN as NULL.
WITH clean AS (
  SELECT equipment_id, CAST(ts AS DATE) AS day,
         CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature, CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vibration, CASE WHEN isnan(rpm) THEN NULL ELSE rpm END AS rpm,
         CASE WHEN isnan(power_kw) THEN NULL ELSE power_kw END AS power_kw, CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure
  FROM sensor_readings
)
SELECT equipment_id, day, count(*) AS n_readings,
       avg(temperature) AS avg_temperature, max(temperature) AS max_temperature,
       avg(vibration) AS avg_vibration, max(vibration) AS max_vibration,
       avg(rpm) AS avg_rpm, max(rpm) AS max_rpm,
       avg(power_kw) AS avg_power_kw, max(power_kw) AS max_power_kw,
       avg(pressure) AS avg_pressure, max(pressure) AS max_pressure
FROM clean GROUP BY equipment_id, day
