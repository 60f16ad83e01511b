-- Five labelled rows per reading, NULL gaps kept, the exactly selected point flagged.
WITH picked AS (
  SELECT min(r.id) AS id
  FROM sensor_readings r
  WHERE EXISTS (SELECT 1 FROM reading_selections s
                WHERE s.ts IS NOT NULL AND s.equipment_id = r.equipment_id AND s.ts = r.ts)
  GROUP BY r.equipment_id, r.ts
), long AS (
  SELECT id, equipment_id, ts, 'temperature' AS param, '温度 (℃)' AS label, temperature AS value FROM sensor_readings
  UNION ALL SELECT id, equipment_id, ts, 'vibration', '振動 (mm/s)', vibration FROM sensor_readings
  UNION ALL SELECT id, equipment_id, ts, 'rpm', '回転数 (RPM)', rpm FROM sensor_readings
  UNION ALL SELECT id, equipment_id, ts, 'power_kw', '電力 (kW)', power_kw FROM sensor_readings
  UNION ALL SELECT id, equipment_id, ts, 'pressure', '圧力 (MPa)', pressure FROM sensor_readings
)
SELECT l.id, l.equipment_id, l.ts, l.param, l.label,
       CASE WHEN isnan(l.value) THEN NULL ELSE l.value END AS value,
       p.id IS NOT NULL AS is_selected
FROM long l LEFT JOIN picked p ON p.id = l.id
