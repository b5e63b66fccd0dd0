SELECT * FROM (SELECT 'building_id' AS column_name, count(*) FILTER (WHERE building_id IS NULL OR building_id = '') AS missing, ((2 * 10000 * count(*) FILTER (WHERE building_id IS NULL OR building_id = '') + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched
UNION ALL
SELECT 'energy' AS column_name, count(*) FILTER (WHERE energy IS NULL OR energy = '') AS missing, ((2 * 10000 * count(*) FILTER (WHERE energy IS NULL OR energy = '') + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched
UNION ALL
SELECT 'unit' AS column_name, count(*) FILTER (WHERE unit IS NULL OR unit = '') AS missing, ((2 * 10000 * count(*) FILTER (WHERE unit IS NULL OR unit = '') + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched
UNION ALL
SELECT 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS missing, ((2 * 10000 * count(*) FILTER (WHERE date IS NULL) + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched
UNION ALL
SELECT 'hour' AS column_name, count(*) FILTER (WHERE hour IS NULL) AS missing, ((2 * 10000 * count(*) FILTER (WHERE hour IS NULL) + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched
UNION ALL
SELECT 'ts_h' AS column_name, count(*) FILTER (WHERE ts_h IS NULL) AS missing, ((2 * 10000 * count(*) FILTER (WHERE ts_h IS NULL) + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched
UNION ALL
SELECT 'consumption' AS column_name, count(*) FILTER (WHERE consumption IS NULL) AS missing, ((2 * 10000 * count(*) FILTER (WHERE consumption IS NULL) + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched
UNION ALL
SELECT 'name' AS column_name, count(*) FILTER (WHERE name IS NULL OR name = '') AS missing, ((2 * 10000 * count(*) FILTER (WHERE name IS NULL OR name = '') + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched
UNION ALL
SELECT 'building_type' AS column_name, count(*) FILTER (WHERE building_type IS NULL OR building_type = '') AS missing, ((2 * 10000 * count(*) FILTER (WHERE building_type IS NULL OR building_type = '') + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched
UNION ALL
SELECT 'municipality' AS column_name, count(*) FILTER (WHERE municipality IS NULL OR municipality = '') AS missing, ((2 * 10000 * count(*) FILTER (WHERE municipality IS NULL OR municipality = '') + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched
UNION ALL
SELECT 'area_m2' AS column_name, count(*) FILTER (WHERE area_m2 IS NULL) AS missing, ((2 * 10000 * count(*) FILTER (WHERE area_m2 IS NULL) + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched
UNION ALL
SELECT 'year_built' AS column_name, count(*) FILTER (WHERE year_built IS NULL) AS missing, ((2 * 10000 * count(*) FILTER (WHERE year_built IS NULL) + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched
UNION ALL
SELECT 'rating' AS column_name, count(*) FILTER (WHERE rating IS NULL OR rating = '') AS missing, ((2 * 10000 * count(*) FILTER (WHERE rating IS NULL OR rating = '') + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched
UNION ALL
SELECT 'occupants' AS column_name, count(*) FILTER (WHERE occupants IS NULL) AS missing, ((2 * 10000 * count(*) FILTER (WHERE occupants IS NULL) + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched
UNION ALL
SELECT 'temperature' AS column_name, count(*) FILTER (WHERE temperature IS NULL) AS missing, ((2 * 10000 * count(*) FILTER (WHERE temperature IS NULL) + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched
UNION ALL
SELECT 'humidity' AS column_name, count(*) FILTER (WHERE humidity IS NULL) AS missing, ((2 * 10000 * count(*) FILTER (WHERE humidity IS NULL) + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched
UNION ALL
SELECT 'solar' AS column_name, count(*) FILTER (WHERE solar IS NULL) AS missing, ((2 * 10000 * count(*) FILTER (WHERE solar IS NULL) + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched
UNION ALL
SELECT 'wind' AS column_name, count(*) FILTER (WHERE wind IS NULL) AS missing, ((2 * 10000 * count(*) FILTER (WHERE wind IS NULL) + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched
UNION ALL
SELECT 'rain' AS column_name, count(*) FILTER (WHERE rain IS NULL) AS missing, ((2 * 10000 * count(*) FILTER (WHERE rain IS NULL) + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched
UNION ALL
SELECT 'valid_from' AS column_name, count(*) FILTER (WHERE valid_from IS NULL) AS missing, ((2 * 10000 * count(*) FILTER (WHERE valid_from IS NULL) + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched
UNION ALL
SELECT 'unit_price' AS column_name, count(*) FILTER (WHERE unit_price IS NULL) AS missing, ((2 * 10000 * count(*) FILTER (WHERE unit_price IS NULL) + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched
UNION ALL
SELECT 'cost' AS column_name, count(*) FILTER (WHERE cost IS NULL) AS missing, ((2 * 10000 * count(*) FILTER (WHERE cost IS NULL) + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched
UNION ALL
SELECT 'per_occupant' AS column_name, count(*) FILTER (WHERE per_occupant IS NULL) AS missing, ((2 * 10000 * count(*) FILTER (WHERE per_occupant IS NULL) + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched
UNION ALL
SELECT 'per_m2' AS column_name, count(*) FILTER (WHERE per_m2 IS NULL) AS missing, ((2 * 10000 * count(*) FILTER (WHERE per_m2 IS NULL) + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched
UNION ALL
SELECT 'ipe' AS column_name, count(*) FILTER (WHERE ipe IS NULL) AS missing, ((2 * 10000 * count(*) FILTER (WHERE ipe IS NULL) + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched
UNION ALL
SELECT 'type_deviation' AS column_name, count(*) FILTER (WHERE type_deviation IS NULL) AS missing, ((2 * 10000 * count(*) FILTER (WHERE type_deviation IS NULL) + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched
UNION ALL
SELECT 'season' AS column_name, count(*) FILTER (WHERE season IS NULL OR season = '') AS missing, ((2 * 10000 * count(*) FILTER (WHERE season IS NULL OR season = '') + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched
UNION ALL
SELECT 'month' AS column_name, count(*) FILTER (WHERE month IS NULL) AS missing, ((2 * 10000 * count(*) FILTER (WHERE month IS NULL) + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched
UNION ALL
SELECT 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS missing, ((2 * 10000 * count(*) FILTER (WHERE year IS NULL) + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched
UNION ALL
SELECT 'weekday' AS column_name, count(*) FILTER (WHERE weekday IS NULL) AS missing, ((2 * 10000 * count(*) FILTER (WHERE weekday IS NULL) + count(*)) // (2 * count(*))) / 100.0 AS percent FROM enriched) WHERE missing > 0
