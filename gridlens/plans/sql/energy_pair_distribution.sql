WITH pv AS (SELECT building_id, ts_h, CASE WHEN month(date) IN (12, 1, 2) THEN 'Hiver' WHEN month(date) IN (3, 4, 5) THEN 'Printemps' WHEN month(date) IN (6, 7, 8) THEN 'Ete' ELSE 'Automne' END AS season, building_type, municipality, area_m2, occupants, year_built, rating,
        avg(consumption) FILTER (WHERE energy = 'electricite') AS electricite,
        avg(consumption) FILTER (WHERE energy = 'gaz') AS gaz, avg(consumption) FILTER (WHERE energy = 'eau') AS eau
 FROM enriched WHERE building_type IS NOT NULL AND municipality IS NOT NULL AND area_m2 IS NOT NULL
   AND occupants IS NOT NULL AND year_built IS NOT NULL AND rating IS NOT NULL GROUP BY ALL),
full_rows AS (SELECT * FROM pv WHERE electricite IS NOT NULL AND gaz IS NOT NULL AND eau IS NOT NULL),
r AS (SELECT min(electricite) AS lo_electricite, max(electricite) AS hi_electricite, min(gaz) AS lo_gaz, max(gaz) AS hi_gaz, min(eau) AS lo_eau, max(eau) AS hi_eau FROM full_rows),
bn AS (SELECT season, CASE WHEN hi_electricite = lo_electricite THEN 1 ELSE CAST((CASE WHEN (electricite) >= (lo_electricite) + ((CASE WHEN (electricite) < (lo_electricite) + least(greatest(CAST(floor(((electricite) - (lo_electricite)) / (((hi_electricite) - (lo_electricite)) / 20)) AS BIGINT), 0), 19) * (((hi_electricite) - (lo_electricite)) / 20) THEN least(greatest(CAST(floor(((electricite) - (lo_electricite)) / (((hi_electricite) - (lo_electricite)) / 20)) AS BIGINT), 0), 19) - 1 ELSE least(greatest(CAST(floor(((electricite) - (lo_electricite)) / (((hi_electricite) - (lo_electricite)) / 20)) AS BIGINT), 0), 19) END) + 1) * (((hi_electricite) - (lo_electricite)) / 20) AND (CASE WHEN (electricite) < (lo_electricite) + least(greatest(CAST(floor(((electricite) - (lo_electricite)) / (((hi_electricite) - (lo_electricite)) / 20)) AS BIGINT), 0), 19) * (((hi_electricite) - (lo_electricite)) / 20) THEN least(greatest(CAST(floor(((electricite) - (lo_electricite)) / (((hi_electricite) - (lo_electricite)) / 20)) AS BIGINT), 0), 19) - 1 ELSE least(greatest(CAST(floor(((electricite) - (lo_electricite)) / (((hi_electricite) - (lo_electricite)) / 20)) AS BIGINT), 0), 19) END) < 19 THEN (CASE WHEN (electricite) < (lo_electricite) + least(greatest(CAST(floor(((electricite) - (lo_electricite)) / (((hi_electricite) - (lo_electricite)) / 20)) AS BIGINT), 0), 19) * (((hi_electricite) - (lo_electricite)) / 20) THEN least(greatest(CAST(floor(((electricite) - (lo_electricite)) / (((hi_electricite) - (lo_electricite)) / 20)) AS BIGINT), 0), 19) - 1 ELSE least(greatest(CAST(floor(((electricite) - (lo_electricite)) / (((hi_electricite) - (lo_electricite)) / 20)) AS BIGINT), 0), 19) END) + 1 ELSE (CASE WHEN (electricite) < (lo_electricite) + least(greatest(CAST(floor(((electricite) - (lo_electricite)) / (((hi_electricite) - (lo_electricite)) / 20)) AS BIGINT), 0), 19) * (((hi_electricite) - (lo_electricite)) / 20) THEN least(greatest(CAST(floor(((electricite) - (lo_electricite)) / (((hi_electricite) - (lo_electricite)) / 20)) AS BIGINT), 0), 19) - 1 ELSE least(greatest(CAST(floor(((electricite) - (lo_electricite)) / (((hi_electricite) - (lo_electricite)) / 20)) AS BIGINT), 0), 19) END) END) + 1 AS INTEGER) END AS b_electricite, CASE WHEN hi_gaz = lo_gaz THEN 1 ELSE CAST((CASE WHEN (gaz) >= (lo_gaz) + ((CASE WHEN (gaz) < (lo_gaz) + least(greatest(CAST(floor(((gaz) - (lo_gaz)) / (((hi_gaz) - (lo_gaz)) / 20)) AS BIGINT), 0), 19) * (((hi_gaz) - (lo_gaz)) / 20) THEN least(greatest(CAST(floor(((gaz) - (lo_gaz)) / (((hi_gaz) - (lo_gaz)) / 20)) AS BIGINT), 0), 19) - 1 ELSE least(greatest(CAST(floor(((gaz) - (lo_gaz)) / (((hi_gaz) - (lo_gaz)) / 20)) AS BIGINT), 0), 19) END) + 1) * (((hi_gaz) - (lo_gaz)) / 20) AND (CASE WHEN (gaz) < (lo_gaz) + least(greatest(CAST(floor(((gaz) - (lo_gaz)) / (((hi_gaz) - (lo_gaz)) / 20)) AS BIGINT), 0), 19) * (((hi_gaz) - (lo_gaz)) / 20) THEN least(greatest(CAST(floor(((gaz) - (lo_gaz)) / (((hi_gaz) - (lo_gaz)) / 20)) AS BIGINT), 0), 19) - 1 ELSE least(greatest(CAST(floor(((gaz) - (lo_gaz)) / (((hi_gaz) - (lo_gaz)) / 20)) AS BIGINT), 0), 19) END) < 19 THEN (CASE WHEN (gaz) < (lo_gaz) + least(greatest(CAST(floor(((gaz) - (lo_gaz)) / (((hi_gaz) - (lo_gaz)) / 20)) AS BIGINT), 0), 19) * (((hi_gaz) - (lo_gaz)) / 20) THEN least(greatest(CAST(floor(((gaz) - (lo_gaz)) / (((hi_gaz) - (lo_gaz)) / 20)) AS BIGINT), 0), 19) - 1 ELSE least(greatest(CAST(floor(((gaz) - (lo_gaz)) / (((hi_gaz) - (lo_gaz)) / 20)) AS BIGINT), 0), 19) END) + 1 ELSE (CASE WHEN (gaz) < (lo_gaz) + least(greatest(CAST(floor(((gaz) - (lo_gaz)) / (((hi_gaz) - (lo_gaz)) / 20)) AS BIGINT), 0), 19) * (((hi_gaz) - (lo_gaz)) / 20) THEN least(greatest(CAST(floor(((gaz) - (lo_gaz)) / (((hi_gaz) - (lo_gaz)) / 20)) AS BIGINT), 0), 19) - 1 ELSE least(greatest(CAST(floor(((gaz) - (lo_gaz)) / (((hi_gaz) - (lo_gaz)) / 20)) AS BIGINT), 0), 19) END) END) + 1 AS INTEGER) END AS b_gaz, CASE WHEN hi_eau = lo_eau THEN 1 ELSE CAST((CASE WHEN (eau) >= (lo_eau) + ((CASE WHEN (eau) < (lo_eau) + least(greatest(CAST(floor(((eau) - (lo_eau)) / (((hi_eau) - (lo_eau)) / 20)) AS BIGINT), 0), 19) * (((hi_eau) - (lo_eau)) / 20) THEN least(greatest(CAST(floor(((eau) - (lo_eau)) / (((hi_eau) - (lo_eau)) / 20)) AS BIGINT), 0), 19) - 1 ELSE least(greatest(CAST(floor(((eau) - (lo_eau)) / (((hi_eau) - (lo_eau)) / 20)) AS BIGINT), 0), 19) END) + 1) * (((hi_eau) - (lo_eau)) / 20) AND (CASE WHEN (eau) < (lo_eau) + least(greatest(CAST(floor(((eau) - (lo_eau)) / (((hi_eau) - (lo_eau)) / 20)) AS BIGINT), 0), 19) * (((hi_eau) - (lo_eau)) / 20) THEN least(greatest(CAST(floor(((eau) - (lo_eau)) / (((hi_eau) - (lo_eau)) / 20)) AS BIGINT), 0), 19) - 1 ELSE least(greatest(CAST(floor(((eau) - (lo_eau)) / (((hi_eau) - (lo_eau)) / 20)) AS BIGINT), 0), 19) END) < 19 THEN (CASE WHEN (eau) < (lo_eau) + least(greatest(CAST(floor(((eau) - (lo_eau)) / (((hi_eau) - (lo_eau)) / 20)) AS BIGINT), 0), 19) * (((hi_eau) - (lo_eau)) / 20) THEN least(greatest(CAST(floor(((eau) - (lo_eau)) / (((hi_eau) - (lo_eau)) / 20)) AS BIGINT), 0), 19) - 1 ELSE least(greatest(CAST(floor(((eau) - (lo_eau)) / (((hi_eau) - (lo_eau)) / 20)) AS BIGINT), 0), 19) END) + 1 ELSE (CASE WHEN (eau) < (lo_eau) + least(greatest(CAST(floor(((eau) - (lo_eau)) / (((hi_eau) - (lo_eau)) / 20)) AS BIGINT), 0), 19) * (((hi_eau) - (lo_eau)) / 20) THEN least(greatest(CAST(floor(((eau) - (lo_eau)) / (((hi_eau) - (lo_eau)) / 20)) AS BIGINT), 0), 19) - 1 ELSE least(greatest(CAST(floor(((eau) - (lo_eau)) / (((hi_eau) - (lo_eau)) / 20)) AS BIGINT), 0), 19) END) END) + 1 AS INTEGER) END AS b_eau FROM full_rows, r)
SELECT season, var_x, var_y, bin_x, bin_y, count(*) AS rows FROM (SELECT season, 'electricite' AS var_x, 'gaz' AS var_y, b_electricite AS bin_x, b_gaz AS bin_y FROM bn
UNION ALL
SELECT season, 'electricite' AS var_x, 'eau' AS var_y, b_electricite AS bin_x, b_eau AS bin_y FROM bn
UNION ALL
SELECT season, 'gaz' AS var_x, 'eau' AS var_y, b_gaz AS bin_x, b_eau AS bin_y FROM bn) GROUP BY ALL
