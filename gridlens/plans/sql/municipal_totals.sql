SELECT b.municipality, b.building_type, h.energy, h.unit,
       sum(CAST(round(h.consumption * 100) AS BIGINT)) / 100.0 AS total,
       count(DISTINCT h.building_id) AS buildings
FROM hourly h LEFT JOIN buildings b USING (building_id)
GROUP BY ALL
