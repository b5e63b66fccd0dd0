SELECT date, sum(CAST(round(consumption * 100) AS BIGINT)) FILTER (WHERE energy = 'electricite') / 100.0 AS electricite,
       sum(CAST(round(consumption * 100) AS BIGINT)) FILTER (WHERE energy = 'gaz') / 100.0 AS gaz, sum(CAST(round(consumption * 100) AS BIGINT)) FILTER (WHERE energy = 'eau') / 100.0 AS eau
FROM enriched GROUP BY date
