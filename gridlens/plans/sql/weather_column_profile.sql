SELECT 'raw' AS stage, 'municipality' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE municipality IS NULL OR municipality = '') AS missing, ((2 * 10000 * (count(*) - count(*) FILTER (WHERE municipality IS NULL OR municipality = '')) + count(*)) // (2 * count(*))) / 100.0 AS completeness, count(DISTINCT municipality) AS distinct_values FROM weather_raw
UNION ALL
SELECT 'raw' AS stage, 'ts_raw' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE ts_raw IS NULL OR ts_raw = '') AS missing, ((2 * 10000 * (count(*) - count(*) FILTER (WHERE ts_raw IS NULL OR ts_raw = '')) + count(*)) // (2 * count(*))) / 100.0 AS completeness, count(DISTINCT ts_raw) AS distinct_values FROM weather_raw
UNION ALL
SELECT 'raw' AS stage, 'temperature' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE temperature IS NULL OR temperature = '') AS missing, ((2 * 10000 * (count(*) - count(*) FILTER (WHERE temperature IS NULL OR temperature = '')) + count(*)) // (2 * count(*))) / 100.0 AS completeness, count(DISTINCT temperature) AS distinct_values FROM weather_raw
UNION ALL
SELECT 'raw' AS stage, 'humidity' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE humidity IS NULL) AS missing, ((2 * 10000 * (count(*) - count(*) FILTER (WHERE humidity IS NULL)) + count(*)) // (2 * count(*))) / 100.0 AS completeness, count(DISTINCT humidity) AS distinct_values FROM weather_raw
UNION ALL
SELECT 'raw' AS stage, 'solar' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE solar IS NULL) AS missing, ((2 * 10000 * (count(*) - count(*) FILTER (WHERE solar IS NULL)) + count(*)) // (2 * count(*))) / 100.0 AS completeness, count(DISTINCT solar) AS distinct_values FROM weather_raw
UNION ALL
SELECT 'raw' AS stage, 'wind' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE wind IS NULL) AS missing, ((2 * 10000 * (count(*) - count(*) FILTER (WHERE wind IS NULL)) + count(*)) // (2 * count(*))) / 100.0 AS completeness, count(DISTINCT wind) AS distinct_values FROM weather_raw
UNION ALL
SELECT 'raw' AS stage, 'rain' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE rain IS NULL) AS missing, ((2 * 10000 * (count(*) - count(*) FILTER (WHERE rain IS NULL)) + count(*)) // (2 * count(*))) / 100.0 AS completeness, count(DISTINCT rain) AS distinct_values FROM weather_raw
UNION ALL
SELECT 'clean' AS stage, 'municipality' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE municipality IS NULL OR municipality = '') AS missing, ((2 * 10000 * (count(*) - count(*) FILTER (WHERE municipality IS NULL OR municipality = '')) + count(*)) // (2 * count(*))) / 100.0 AS completeness, count(DISTINCT municipality) AS distinct_values FROM weather
UNION ALL
SELECT 'clean' AS stage, 'ts_h' AS column_name, 'timestamp_ntz' AS data_type, count(*) FILTER (WHERE ts_h IS NULL) AS missing, ((2 * 10000 * (count(*) - count(*) FILTER (WHERE ts_h IS NULL)) + count(*)) // (2 * count(*))) / 100.0 AS completeness, count(DISTINCT ts_h) AS distinct_values FROM weather
UNION ALL
SELECT 'clean' AS stage, 'temperature' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE temperature IS NULL) AS missing, ((2 * 10000 * (count(*) - count(*) FILTER (WHERE temperature IS NULL)) + count(*)) // (2 * count(*))) / 100.0 AS completeness, count(DISTINCT temperature) AS distinct_values FROM weather
UNION ALL
SELECT 'clean' AS stage, 'humidity' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE humidity IS NULL) AS missing, ((2 * 10000 * (count(*) - count(*) FILTER (WHERE humidity IS NULL)) + count(*)) // (2 * count(*))) / 100.0 AS completeness, count(DISTINCT humidity) AS distinct_values FROM weather
UNION ALL
SELECT 'clean' AS stage, 'solar' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE solar IS NULL) AS missing, ((2 * 10000 * (count(*) - count(*) FILTER (WHERE solar IS NULL)) + count(*)) // (2 * count(*))) / 100.0 AS completeness, count(DISTINCT solar) AS distinct_values FROM weather
UNION ALL
SELECT 'clean' AS stage, 'wind' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE wind IS NULL) AS missing, ((2 * 10000 * (count(*) - count(*) FILTER (WHERE wind IS NULL)) + count(*)) // (2 * count(*))) / 100.0 AS completeness, count(DISTINCT wind) AS distinct_values FROM weather
UNION ALL
SELECT 'clean' AS stage, 'rain' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE rain IS NULL) AS missing, ((2 * 10000 * (count(*) - count(*) FILTER (WHERE rain IS NULL)) + count(*)) // (2 * count(*))) / 100.0 AS completeness, count(DISTINCT rain) AS distinct_values FROM weather
UNION ALL
SELECT 'clean' AS stage, 'day' AS column_name, 'date' AS data_type, count(*) FILTER (WHERE day IS NULL) AS missing, ((2 * 10000 * (count(*) - count(*) FILTER (WHERE day IS NULL)) + count(*)) // (2 * count(*))) / 100.0 AS completeness, count(DISTINCT day) AS distinct_values FROM weather
UNION ALL
SELECT 'clean' AS stage, 'month' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE month IS NULL) AS missing, ((2 * 10000 * (count(*) - count(*) FILTER (WHERE month IS NULL)) + count(*)) // (2 * count(*))) / 100.0 AS completeness, count(DISTINCT month) AS distinct_values FROM weather
UNION ALL
SELECT 'clean' AS stage, 'season' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE season IS NULL OR season = '') AS missing, ((2 * 10000 * (count(*) - count(*) FILTER (WHERE season IS NULL OR season = '')) + count(*)) // (2 * count(*))) / 100.0 AS completeness, count(DISTINCT season) AS distinct_values FROM weather
UNION ALL
SELECT 'clean' AS stage, 'weekday' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE weekday IS NULL) AS missing, ((2 * 10000 * (count(*) - count(*) FILTER (WHERE weekday IS NULL)) + count(*)) // (2 * count(*))) / 100.0 AS completeness, count(DISTINCT weekday) AS distinct_values FROM weather
