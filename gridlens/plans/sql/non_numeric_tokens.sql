SELECT value_raw, count(*) AS rows FROM readings_raw
WHERE value_raw IS NOT NULL AND NOT regexp_full_match(value_raw, '-?[0-9]+[.,]?[0-9]*')
GROUP BY value_raw
