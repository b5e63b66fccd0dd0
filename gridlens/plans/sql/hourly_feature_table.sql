SELECT * FROM (SELECT building_id, ts_h, avg(consumption) FILTER (WHERE energy = 'electricite') AS electricite,
        avg(consumption) FILTER (WHERE energy = 'gaz') AS gaz, avg(consumption) FILTER (WHERE energy = 'eau') AS eau,
        max(temperature) AS temperature, max(humidity) AS humidity, max(solar) AS solar, max(wind) AS wind,
        max(area_m2) AS area_m2, max(occupants) AS occupants, max(year_built) AS year_built
 FROM enriched GROUP BY building_id, ts_h)
