WITH intens AS (
  SELECT h.*, b.building_type,
         CASE WHEN h.energy IN ('electricite', 'gaz') AND b.area_m2 > 0
              THEN ((20 * CAST(round(h.consumption * 100) AS BIGINT) + b.area_m2) // (2 * b.area_m2)) / 1000.0 END AS intensity
  FROM hourly h LEFT JOIN buildings b USING (building_id)),
ordered AS (
  SELECT building_type, intensity,
         row_number() OVER (PARTITION BY building_type ORDER BY intensity) AS k,
         count(*) OVER (PARTITION BY building_type) AS n
  FROM intens WHERE intensity IS NOT NULL AND building_type IS NOT NULL),
medians AS (SELECT building_type, intensity AS type_median, n FROM ordered WHERE k = CAST(ceil(n / 2.0) AS BIGINT))
SELECT i.building_id, i.energy, i.date, i.hour, i.building_type, i.consumption, i.intensity, m.type_median
FROM intens i JOIN medians m USING (building_type) WHERE i.intensity > 3 * m.type_median
