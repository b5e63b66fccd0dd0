WITH pv AS (SELECT building_id, ts_h, CASE WHEN month(date) IN (12, 1, 2) THEN 'Hiver' WHEN month(date) IN (3, 4, 5) THEN 'Printemps' WHEN month(date) IN (6, 7, 8) THEN 'Ete' ELSE 'Automne' END AS season, building_type, municipality, area_m2, occupants, year_built, rating,
        avg(consumption) FILTER (WHERE energy = 'electricite') AS electricite,
        avg(consumption) FILTER (WHERE energy = 'gaz') AS gaz, avg(consumption) FILTER (WHERE energy = 'eau') AS eau
 FROM enriched WHERE building_type IS NOT NULL AND municipality IS NOT NULL AND area_m2 IS NOT NULL
   AND occupants IS NOT NULL AND year_built IS NOT NULL AND rating IS NOT NULL GROUP BY ALL),
st AS (SELECT building_type, count(*) AS n, stddev_samp(electricite) * pow(count(*), -0.2) AS h,
              min(electricite) AS lo, max(electricite) AS hi
       FROM pv WHERE electricite IS NOT NULL GROUP BY building_type),
vc AS (SELECT building_type, electricite AS v, count(*) AS c FROM pv WHERE electricite IS NOT NULL GROUP BY ALL),
grid AS (SELECT st.*, CAST(p AS INTEGER) AS point, lo + p * (hi - lo) / 99 AS x FROM st, range(100) t(p) WHERE h > 0)
SELECT g.building_type, g.point, g.x,
       sum(vc.c * exp(-((g.x - vc.v) / g.h) * ((g.x - vc.v) / g.h) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid g JOIN vc USING (building_type) GROUP BY g.building_type, g.point, g.x, g.n, g.h
UNION ALL
SELECT building_type, 0, lo, NULL FROM st WHERE h IS NULL OR h <= 0
