SELECT rating, building_type, n, mean, hw AS half_width, mean - hw AS low, mean + hw AS high
FROM (SELECT rating, building_type, count(*) AS n, avg(per_m2) AS mean,
             CASE WHEN count(*) >= 2 THEN 1.96 * stddev_samp(per_m2) / sqrt(count(*)) END AS hw
      FROM enriched WHERE rating IN ('A','B','C','D','E','F','G') AND building_type IS NOT NULL AND per_m2 IS NOT NULL GROUP BY ALL)
