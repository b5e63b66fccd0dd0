SELECT * FROM (SELECT building_id, ts_h, CASE WHEN month(date) IN (12, 1, 2) THEN 'Hiver' WHEN month(date) IN (3, 4, 5) THEN 'Printemps' WHEN month(date) IN (6, 7, 8) THEN 'Ete' ELSE 'Automne' END AS season, building_type, municipality, area_m2, occupants, year_built, rating,
        avg(consumption) FILTER (WHERE energy = 'electricite') AS electricite,
        avg(consumption) FILTER (WHERE energy = 'gaz') AS gaz, avg(consumption) FILTER (WHERE energy = 'eau') AS eau
 FROM enriched WHERE building_type IS NOT NULL AND municipality IS NOT NULL AND area_m2 IS NOT NULL
   AND occupants IS NOT NULL AND year_built IS NOT NULL AND rating IS NOT NULL GROUP BY ALL)
