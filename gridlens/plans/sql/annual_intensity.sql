WITH ai AS (SELECT building_id, rating, area_m2, sum(kwh) AS annual_kwh, sum(kwh) / area_m2 AS annual_intensity FROM (
   SELECT building_id, energy, rating, area_m2, avg(consumption) * 8760 AS kwh FROM (
     SELECT DISTINCT building_id, energy, unit, date, hour, consumption, rating, area_m2 FROM enriched
     WHERE energy IN ('electricite', 'gaz')) GROUP BY ALL) WHERE area_m2 > 0 GROUP BY building_id, rating, area_m2)
SELECT * FROM ai
