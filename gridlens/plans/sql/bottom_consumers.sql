SELECT CAST(row_number() OVER (ORDER BY total DESC, building_id) AS INTEGER) AS rank, building_id, name, building_type, municipality, total
FROM (SELECT * FROM (SELECT building_id, name, building_type, municipality, sum(CAST(round(consumption * 100) AS BIGINT)) / 100.0 AS total FROM enriched
 WHERE building_id IS NOT NULL AND name IS NOT NULL AND building_type IS NOT NULL AND municipality IS NOT NULL GROUP BY ALL) ORDER BY total, building_id LIMIT 10)
