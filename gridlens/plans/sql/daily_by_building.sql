SELECT * FROM (SELECT building_id, name, building_type, municipality, area_m2, date, sum(CAST(round(consumption * 100) AS BIGINT)) / 100.0 AS daily_total FROM enriched
 WHERE building_id IS NOT NULL AND name IS NOT NULL AND building_type IS NOT NULL AND municipality IS NOT NULL AND area_m2 IS NOT NULL GROUP BY ALL)
