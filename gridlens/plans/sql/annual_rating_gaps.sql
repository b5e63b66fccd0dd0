WITH ai AS (SELECT building_id, rating, area_m2, sum(kwh) AS annual_kwh, sum(kwh) / area_m2 AS annual_intensity FROM (
   SELECT building_id, energy, rating, area_m2, avg(consumption) * 8760 AS kwh FROM (
     SELECT DISTINCT building_id, energy, unit, date, hour, consumption, rating, area_m2 FROM enriched
     WHERE energy IN ('electricite', 'gaz')) GROUP BY ALL) WHERE area_m2 > 0 GROUP BY building_id, rating, area_m2)
SELECT building_id, rating, annual_intensity, rating_ref, gap, CAST(row_number() OVER (ORDER BY gap DESC, building_id) AS INTEGER) AS rank
FROM (SELECT building_id, rating, annual_intensity, CASE rating WHEN 'A' THEN 50 WHEN 'B' THEN 90 WHEN 'C' THEN 150 WHEN 'D' THEN 230 WHEN 'E' THEN 330 WHEN 'F' THEN 450 WHEN 'G' THEN 600 END AS rating_ref, annual_intensity - (CASE rating WHEN 'A' THEN 50 WHEN 'B' THEN 90 WHEN 'C' THEN 150 WHEN 'D' THEN 230 WHEN 'E' THEN 330 WHEN 'F' THEN 450 WHEN 'G' THEN 600 END) AS gap FROM ai) WHERE gap > 50
