WITH dbb AS (SELECT building_id, name, building_type, municipality, area_m2, date, sum(CAST(round(consumption * 100) AS BIGINT)) / 100.0 AS daily_total FROM enriched
 WHERE building_id IS NOT NULL AND name IS NOT NULL AND building_type IS NOT NULL AND municipality IS NOT NULL AND area_m2 IS NOT NULL GROUP BY ALL),
fit AS (SELECT regr_slope(daily_total, area_m2) AS slope, regr_intercept(daily_total, area_m2) AS intercept,
               CASE WHEN isnan(corr(daily_total, area_m2)) THEN NULL ELSE corr(daily_total, area_m2) END AS r, count(*) AS n FROM dbb),
parts AS (SELECT 'fit' AS part, NULL::INTEGER AS bin, NULL::DOUBLE AS lo, NULL::DOUBLE AS hi, NULL::BIGINT AS rows
          UNION ALL SELECT 'area_m2' AS part, CAST(b AS INTEGER) AS bin, lo + (b - 1) * (hi - lo) / 20 AS lo,
       CASE WHEN b = 20 THEN hi ELSE lo + b * (hi - lo) / 20 END AS hi,
       (SELECT count(*) FROM dbb, (SELECT min(CAST(area_m2 AS DOUBLE)) AS l2, max(CAST(area_m2 AS DOUBLE)) AS h2 FROM dbb) q
        WHERE (CASE WHEN q.h2 = q.l2 THEN 20 ELSE CAST((CASE WHEN (CAST(area_m2 AS DOUBLE)) >= (q.l2) + ((CASE WHEN (CAST(area_m2 AS DOUBLE)) < (q.l2) + least(greatest(CAST(floor(((CAST(area_m2 AS DOUBLE)) - (q.l2)) / (((q.h2) - (q.l2)) / 20)) AS BIGINT), 0), 19) * (((q.h2) - (q.l2)) / 20) THEN least(greatest(CAST(floor(((CAST(area_m2 AS DOUBLE)) - (q.l2)) / (((q.h2) - (q.l2)) / 20)) AS BIGINT), 0), 19) - 1 ELSE least(greatest(CAST(floor(((CAST(area_m2 AS DOUBLE)) - (q.l2)) / (((q.h2) - (q.l2)) / 20)) AS BIGINT), 0), 19) END) + 1) * (((q.h2) - (q.l2)) / 20) AND (CASE WHEN (CAST(area_m2 AS DOUBLE)) < (q.l2) + least(greatest(CAST(floor(((CAST(area_m2 AS DOUBLE)) - (q.l2)) / (((q.h2) - (q.l2)) / 20)) AS BIGINT), 0), 19) * (((q.h2) - (q.l2)) / 20) THEN least(greatest(CAST(floor(((CAST(area_m2 AS DOUBLE)) - (q.l2)) / (((q.h2) - (q.l2)) / 20)) AS BIGINT), 0), 19) - 1 ELSE least(greatest(CAST(floor(((CAST(area_m2 AS DOUBLE)) - (q.l2)) / (((q.h2) - (q.l2)) / 20)) AS BIGINT), 0), 19) END) < 19 THEN (CASE WHEN (CAST(area_m2 AS DOUBLE)) < (q.l2) + least(greatest(CAST(floor(((CAST(area_m2 AS DOUBLE)) - (q.l2)) / (((q.h2) - (q.l2)) / 20)) AS BIGINT), 0), 19) * (((q.h2) - (q.l2)) / 20) THEN least(greatest(CAST(floor(((CAST(area_m2 AS DOUBLE)) - (q.l2)) / (((q.h2) - (q.l2)) / 20)) AS BIGINT), 0), 19) - 1 ELSE least(greatest(CAST(floor(((CAST(area_m2 AS DOUBLE)) - (q.l2)) / (((q.h2) - (q.l2)) / 20)) AS BIGINT), 0), 19) END) + 1 ELSE (CASE WHEN (CAST(area_m2 AS DOUBLE)) < (q.l2) + least(greatest(CAST(floor(((CAST(area_m2 AS DOUBLE)) - (q.l2)) / (((q.h2) - (q.l2)) / 20)) AS BIGINT), 0), 19) * (((q.h2) - (q.l2)) / 20) THEN least(greatest(CAST(floor(((CAST(area_m2 AS DOUBLE)) - (q.l2)) / (((q.h2) - (q.l2)) / 20)) AS BIGINT), 0), 19) - 1 ELSE least(greatest(CAST(floor(((CAST(area_m2 AS DOUBLE)) - (q.l2)) / (((q.h2) - (q.l2)) / 20)) AS BIGINT), 0), 19) END) END) + 1 AS INTEGER) END) = t.b) AS rows
FROM (SELECT min(CAST(area_m2 AS DOUBLE)) AS lo, max(CAST(area_m2 AS DOUBLE)) AS hi FROM dbb), range(1, 21) t(b) UNION ALL SELECT 'daily_total' AS part, CAST(b AS INTEGER) AS bin, lo + (b - 1) * (hi - lo) / 20 AS lo,
       CASE WHEN b = 20 THEN hi ELSE lo + b * (hi - lo) / 20 END AS hi,
       (SELECT count(*) FROM dbb, (SELECT min(CAST(daily_total AS DOUBLE)) AS l2, max(CAST(daily_total AS DOUBLE)) AS h2 FROM dbb) q
        WHERE (CASE WHEN q.h2 = q.l2 THEN 20 ELSE CAST((CASE WHEN (CAST(daily_total AS DOUBLE)) >= (q.l2) + ((CASE WHEN (CAST(daily_total AS DOUBLE)) < (q.l2) + least(greatest(CAST(floor(((CAST(daily_total AS DOUBLE)) - (q.l2)) / (((q.h2) - (q.l2)) / 20)) AS BIGINT), 0), 19) * (((q.h2) - (q.l2)) / 20) THEN least(greatest(CAST(floor(((CAST(daily_total AS DOUBLE)) - (q.l2)) / (((q.h2) - (q.l2)) / 20)) AS BIGINT), 0), 19) - 1 ELSE least(greatest(CAST(floor(((CAST(daily_total AS DOUBLE)) - (q.l2)) / (((q.h2) - (q.l2)) / 20)) AS BIGINT), 0), 19) END) + 1) * (((q.h2) - (q.l2)) / 20) AND (CASE WHEN (CAST(daily_total AS DOUBLE)) < (q.l2) + least(greatest(CAST(floor(((CAST(daily_total AS DOUBLE)) - (q.l2)) / (((q.h2) - (q.l2)) / 20)) AS BIGINT), 0), 19) * (((q.h2) - (q.l2)) / 20) THEN least(greatest(CAST(floor(((CAST(daily_total AS DOUBLE)) - (q.l2)) / (((q.h2) - (q.l2)) / 20)) AS BIGINT), 0), 19) - 1 ELSE least(greatest(CAST(floor(((CAST(daily_total AS DOUBLE)) - (q.l2)) / (((q.h2) - (q.l2)) / 20)) AS BIGINT), 0), 19) END) < 19 THEN (CASE WHEN (CAST(daily_total AS DOUBLE)) < (q.l2) + least(greatest(CAST(floor(((CAST(daily_total AS DOUBLE)) - (q.l2)) / (((q.h2) - (q.l2)) / 20)) AS BIGINT), 0), 19) * (((q.h2) - (q.l2)) / 20) THEN least(greatest(CAST(floor(((CAST(daily_total AS DOUBLE)) - (q.l2)) / (((q.h2) - (q.l2)) / 20)) AS BIGINT), 0), 19) - 1 ELSE least(greatest(CAST(floor(((CAST(daily_total AS DOUBLE)) - (q.l2)) / (((q.h2) - (q.l2)) / 20)) AS BIGINT), 0), 19) END) + 1 ELSE (CASE WHEN (CAST(daily_total AS DOUBLE)) < (q.l2) + least(greatest(CAST(floor(((CAST(daily_total AS DOUBLE)) - (q.l2)) / (((q.h2) - (q.l2)) / 20)) AS BIGINT), 0), 19) * (((q.h2) - (q.l2)) / 20) THEN least(greatest(CAST(floor(((CAST(daily_total AS DOUBLE)) - (q.l2)) / (((q.h2) - (q.l2)) / 20)) AS BIGINT), 0), 19) - 1 ELSE least(greatest(CAST(floor(((CAST(daily_total AS DOUBLE)) - (q.l2)) / (((q.h2) - (q.l2)) / 20)) AS BIGINT), 0), 19) END) END) + 1 AS INTEGER) END) = t.b) AS rows
FROM (SELECT min(CAST(daily_total AS DOUBLE)) AS lo, max(CAST(daily_total AS DOUBLE)) AS hi FROM dbb), range(1, 21) t(b))
SELECT parts.*, fit.slope, fit.intercept, fit.r, fit.n FROM parts, fit
