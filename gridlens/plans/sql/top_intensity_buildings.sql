SELECT CAST(row_number() OVER (ORDER BY mean_per_m2 DESC NULLS LAST, building_id) AS INTEGER) AS rank, building_id,
       name || ' (' || municipality || ')' AS label, building_type, mean_per_m2
FROM (SELECT building_id, name, building_type, municipality, avg(per_m2) AS mean_per_m2 FROM enriched
      WHERE name IS NOT NULL AND building_type IS NOT NULL AND municipality IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 10
