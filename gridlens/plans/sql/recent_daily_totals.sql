WITH tr AS (SELECT * FROM enriched WHERE date >= (SELECT CAST(max(date) - INTERVAL 6 MONTH AS DATE) FROM enriched))
SELECT date, sum(CAST(round(consumption * 100) AS BIGINT)) / 100.0 AS total FROM tr GROUP BY date
