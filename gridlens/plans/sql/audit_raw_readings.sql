SELECT check_name AS "check", rows, ((2 * 10000 * rows + total) // (2 * total)) / 100.0 AS percent
FROM (SELECT *, total AS t FROM (
      SELECT count(*) AS total,
             count(*) FILTER (WHERE value_raw IS NOT NULL AND NOT regexp_full_match(value_raw, '-?[0-9]+[.,]?[0-9]*')) AS non_numeric,
             count(*) FILTER (WHERE contains(value_raw, ',')) AS decimal_comma,
             count(*) FILTER (WHERE value < 0) AS negative,
             count(*) FILTER (WHERE value > 15000) AS above_15000,
             count(*) - (SELECT count(*) FROM (SELECT DISTINCT building_id, ts_raw, energy FROM readings_raw)) AS duplicate
      FROM parsed))
UNPIVOT (rows FOR check_name IN (t AS 'total', non_numeric, decimal_comma, negative, above_15000, duplicate))
