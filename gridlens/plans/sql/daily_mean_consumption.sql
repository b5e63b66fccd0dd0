SELECT building_id, date, energy, unit,
       ((2 * sum(CAST(round(value * 10000) AS BIGINT)) + 100 * count(*)) // (200 * count(*))) / 100.0 AS consumption
FROM clean GROUP BY building_id, date, energy, unit
