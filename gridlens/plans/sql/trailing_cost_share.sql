WITH tr AS (SELECT * FROM enriched WHERE date >= (SELECT CAST(max(date) - INTERVAL 6 MONTH AS DATE) FROM enriched))
SELECT energy, cost, CASE WHEN sum(cost) OVER () <> 0 THEN 100.0 * cost / sum(cost) OVER () END AS percent,
       CAST(row_number() OVER (ORDER BY cost DESC, energy) AS INTEGER) AS rank
FROM (SELECT energy, sum(CAST(round(cost * 1000) AS BIGINT)) / 1000.0 AS cost FROM tr GROUP BY energy)
