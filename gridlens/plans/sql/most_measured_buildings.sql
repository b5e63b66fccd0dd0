SELECT CAST(row_number() OVER (ORDER BY r.rows DESC, r.building_id) AS INTEGER) AS rank, r.building_id, r.rows,
       b.name, b.building_type, b.municipality, b.area_m2, b.rating
FROM (SELECT building_id, count(*) AS rows FROM readings_raw GROUP BY building_id) r
LEFT JOIN buildings b USING (building_id)
QUALIFY rank <= 10
