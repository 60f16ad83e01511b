-- Readings breaking their machine type's sensor presence rules (idle readings pass).
WITH r AS (
  SELECT s.id, s.equipment_id, e.equipment_type,
         CASE WHEN isnan(s.temperature) THEN NULL ELSE s.temperature END AS t,
         CASE WHEN isnan(s.vibration) THEN NULL ELSE s.vibration END AS v,
         CASE WHEN isnan(s.rpm) THEN NULL ELSE s.rpm END AS rpm,
         CASE WHEN isnan(s.power_kw) THEN NULL ELSE s.power_kw END AS p,
         CASE WHEN isnan(s.pressure) THEN NULL ELSE s.pressure END AS pressure
  FROM sensor_readings s JOIN equipment e ON e.id = s.equipment_id
), ruled AS (
  SELECT id, equipment_id, equipment_type,
    CASE
      WHEN equipment_type = 'cnc_lathe' AND rpm IS NULL THEN 'rpm_required'
      WHEN equipment_type = 'cnc_lathe' AND pressure IS NOT NULL THEN 'pressure_forbidden'
      WHEN equipment_type IN ('press', 'injection_molder') AND pressure IS NULL THEN 'pressure_required'
      WHEN equipment_type IN ('press', 'injection_molder') AND rpm IS NOT NULL THEN 'rpm_forbidden'
      WHEN equipment_type = 'welding_robot' AND NOT (rpm IS NULL OR rpm = 0) THEN 'rpm_forbidden'
      WHEN equipment_type = 'welding_robot' AND NOT (pressure IS NULL OR pressure = 0) THEN 'pressure_forbidden'
    END AS rule
  FROM r
  WHERE NOT (coalesce(t = 0, false) AND coalesce(v = 0, false) AND coalesce(rpm = 0, false)
             AND coalesce(p = 0, false) AND coalesce(pressure = 0, false))
)
SELECT * FROM ruled WHERE rule IS NOT NULL
