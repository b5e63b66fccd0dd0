WITH tr AS (SELECT * FROM enriched WHERE date >= (SELECT CAST(max(date) - INTERVAL 6 MONTH AS DATE) FROM enriched))
SELECT CAST(row_number() OVER (ORDER BY total DESC, municipality) AS INTEGER) AS rank, municipality, electricite, gaz, eau, total
FROM (SELECT municipality,
             coalesce(sum(CAST(round(cost * 1000) AS BIGINT)) FILTER (WHERE energy = 'electricite'), 0) / 1000.0 AS electricite,
             coalesce(sum(CAST(round(cost * 1000) AS BIGINT)) FILTER (WHERE energy = 'gaz'), 0) / 1000.0 AS gaz,
             coalesce(sum(CAST(round(cost * 1000) AS BIGINT)) FILTER (WHERE energy = 'eau'), 0) / 1000.0 AS eau,
             coalesce(sum(CAST(round(cost * 1000) AS BIGINT)), 0) / 1000.0 AS total
      FROM tr WHERE municipality IS NOT NULL GROUP BY municipality)
QUALIFY rank <= 15
