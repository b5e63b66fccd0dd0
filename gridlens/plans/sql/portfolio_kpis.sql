SELECT 'consumption' AS kpi, energy AS dimension, CAST(year(date) AS INTEGER) AS year, sum(CAST(round(consumption * 100) AS BIGINT)) / 100.0 AS value FROM enriched GROUP BY ALL
UNION ALL SELECT 'cost', energy, CAST(year(date) AS INTEGER), sum(CAST(round(cost * 1000) AS BIGINT)) / 1000.0 FROM enriched GROUP BY ALL
UNION ALL SELECT 'mean_per_m2', building_type, CAST(year(date) AS INTEGER), avg(per_m2) FROM enriched WHERE building_type IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'buildings', coalesce(rating, 'unknown'), CAST(year(date) AS INTEGER), count(DISTINCT building_id) FROM enriched GROUP BY ALL
