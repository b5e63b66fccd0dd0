WITH f AS (SELECT regr_slope(consumption, temperature) AS slope, regr_intercept(consumption, temperature) AS intercept,
                  min(temperature) AS lo, max(temperature) AS hi, count(*) AS n
           FROM enriched WHERE energy = 'gaz' AND temperature IS NOT NULL AND consumption IS NOT NULL)
SELECT CAST(p AS INTEGER) AS point, lo + p * (hi - lo) / 199 AS temperature, slope * (lo + p * (hi - lo) / 199) + intercept AS fitted,
       slope, intercept
FROM f, range(200) t(p) WHERE n >= 2 AND hi > lo
