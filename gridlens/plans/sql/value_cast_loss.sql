SELECT 'readings_raw.value_raw' AS column_name, count(*) AS rows, count(*) FILTER (WHERE value_raw IS NULL) AS null_before,
       count(*) FILTER (WHERE value IS NULL) AS null_after,
       count(*) FILTER (WHERE value IS NULL) - count(*) FILTER (WHERE value_raw IS NULL) AS lost
FROM parsed
UNION ALL
SELECT 'weather_raw.temperature', count(*), count(*) FILTER (WHERE temperature_text IS NULL),
       count(*) FILTER (WHERE temperature_value IS NULL),
       count(*) FILTER (WHERE temperature_value IS NULL) - count(*) FILTER (WHERE temperature_text IS NULL)
FROM wparsed
