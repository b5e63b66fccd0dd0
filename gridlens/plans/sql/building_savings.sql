WITH tr AS (SELECT * FROM enriched WHERE date >= (SELECT CAST(max(date) - INTERVAL 6 MONTH AS DATE) FROM enriched)), bs AS (SELECT building_id, name, building_type, municipality, rating, area_m2, mean_per_m2, target,
       CASE WHEN mean_per_m2 IS NOT NULL THEN greatest(0.0, mean_per_m2 - target) END AS saving_per_m2,
       CASE WHEN mean_per_m2 IS NOT NULL THEN greatest(0.0, mean_per_m2 - target) END * area_m2 AS saving
  FROM (SELECT building_id, name, building_type, municipality, rating, area_m2, avg(per_m2) AS mean_per_m2,
               CAST(least(coalesce(CASE rating WHEN 'A' THEN 50 WHEN 'B' THEN 90 WHEN 'C' THEN 150 WHEN 'D' THEN 230 WHEN 'E' THEN 330 WHEN 'F' THEN 450 WHEN 'G' THEN 600 END, 150), 150) AS INTEGER) AS target
        FROM tr WHERE name IS NOT NULL AND building_type IS NOT NULL AND municipality IS NOT NULL AND rating IS NOT NULL AND area_m2 IS NOT NULL
        GROUP BY ALL))
SELECT * FROM bs
