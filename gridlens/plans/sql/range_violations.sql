SELECT 'consumption' AS measure, energy AS grp, count(*) FILTER (WHERE value < 0) AS below,
       count(*) FILTER (WHERE value > 15000) AS above FROM parsed GROUP BY energy
UNION ALL
SELECT 'temperature', 'all', count(*) FILTER (WHERE temperature_value < -40), count(*) FILTER (WHERE temperature_value > 50) FROM wparsed
UNION ALL
SELECT 'humidity', 'all', count(*) FILTER (WHERE humidity_raw < 0), count(*) FILTER (WHERE humidity_raw > 100) FROM wparsed
