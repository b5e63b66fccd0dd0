SELECT building_id, count(*) AS rows FROM readings_raw GROUP BY building_id
