SELECT * FROM (SELECT municipality, date_trunc('month', date) AS month, sum(CAST(round(consumption * 100) AS BIGINT)) / 100.0 AS total FROM enriched WHERE municipality IS NOT NULL GROUP BY ALL)
