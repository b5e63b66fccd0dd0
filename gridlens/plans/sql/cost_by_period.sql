SELECT 'month' AS grain, building_id, energy, CAST(date_trunc('month', date) AS DATE) AS period,
       sum(CAST(round(consumption * 100) AS BIGINT)) / 100.0 AS consumption, sum(CAST(round(cost * 1000) AS BIGINT)) / 1000.0 AS cost
FROM enriched GROUP BY ALL
