SELECT 'raw' AS kind, building_id, ts_raw, NULL::TIMESTAMP AS ts, energy, count(*) AS rows
FROM readings_raw GROUP BY building_id, ts_raw, energy HAVING count(*) > 1
UNION ALL
SELECT 'parsed', building_id, NULL, ts, energy, count(*) FROM parsed WHERE ts IS NOT NULL
GROUP BY building_id, ts, energy HAVING count(*) > 1
