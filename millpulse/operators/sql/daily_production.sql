-- Produced quantity per machine and day from hourly reports.
SELECT equipment_id, CAST(ts AS DATE) AS day, CAST(sum(quantity) AS BIGINT) AS quantity,
       count(*) AS n_reports, count(*) FILTER (WHERE quantity IS NULL) AS n_null
FROM production_counts GROUP BY equipment_id, CAST(ts AS DATE)
