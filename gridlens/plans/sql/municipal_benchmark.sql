WITH levels AS (
    SELECT b.municipality, b.building_type, b.area_m2, h.energy, h.unit, h.level
    FROM (SELECT building_id, energy, unit, avg(consumption) AS level FROM hourly GROUP BY ALL) h
    JOIN buildings b USING (building_id) WHERE b.area_m2 > 0
),
rates AS (
    SELECT building_type, energy, unit, sum(level) / sum(area_m2) AS rate FROM levels GROUP BY ALL
)
SELECT municipality, energy, unit, count(*) AS buildings, sum(level) AS actual, sum(rate * area_m2) AS expected,
       sum(level) / nullif(sum(rate * area_m2), 0) AS ratio
FROM levels JOIN rates USING (building_type, energy, unit) GROUP BY municipality, energy, unit
