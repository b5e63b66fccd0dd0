SELECT 'building_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE building_id IS NULL OR building_id = '') AS missing, ((2 * 10000 * (count(*) - count(*) FILTER (WHERE building_id IS NULL OR building_id = '')) + count(*)) // (2 * count(*))) / 100.0 AS completeness, count(DISTINCT building_id) AS distinct_values FROM readings_raw
UNION ALL
SELECT 'ts_raw' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE ts_raw IS NULL OR ts_raw = '') AS missing, ((2 * 10000 * (count(*) - count(*) FILTER (WHERE ts_raw IS NULL OR ts_raw = '')) + count(*)) // (2 * count(*))) / 100.0 AS completeness, count(DISTINCT ts_raw) AS distinct_values FROM readings_raw
UNION ALL
SELECT 'energy' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE energy IS NULL OR energy = '') AS missing, ((2 * 10000 * (count(*) - count(*) FILTER (WHERE energy IS NULL OR energy = '')) + count(*)) // (2 * count(*))) / 100.0 AS completeness, count(DISTINCT energy) AS distinct_values FROM readings_raw
UNION ALL
SELECT 'value_raw' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE value_raw IS NULL OR value_raw = '') AS missing, ((2 * 10000 * (count(*) - count(*) FILTER (WHERE value_raw IS NULL OR value_raw = '')) + count(*)) // (2 * count(*))) / 100.0 AS completeness, count(DISTINCT value_raw) AS distinct_values FROM readings_raw
UNION ALL
SELECT 'unit' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE unit IS NULL OR unit = '') AS missing, ((2 * 10000 * (count(*) - count(*) FILTER (WHERE unit IS NULL OR unit = '')) + count(*)) // (2 * count(*))) / 100.0 AS completeness, count(DISTINCT unit) AS distinct_values FROM readings_raw
UNION ALL
SELECT 'received_at' AS column_name, 'timestamp' AS data_type, count(*) FILTER (WHERE received_at IS NULL) AS missing, ((2 * 10000 * (count(*) - count(*) FILTER (WHERE received_at IS NULL)) + count(*)) // (2 * count(*))) / 100.0 AS completeness, count(DISTINCT received_at) AS distinct_values FROM readings_raw
