SELECT c.building_id, energy, unit, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       ((2 * sum(CAST(round(value * 10000) AS BIGINT)) + 100 * count(*)) // (200 * count(*))) / 100.0 AS mean,
       round(min(value), 2) AS min, round(max(value), 2) AS max, count(*) AS readings,
       any_value(b.municipality) AS municipality
FROM clean c LEFT JOIN buildings b USING (building_id)
GROUP BY c.building_id, energy, unit, year(ts), month(ts)
