SELECT d.rating, s.mean_per_m2, s.std_per_m2, coalesce(s.rows, 0) AS rows
FROM (VALUES ('A'), ('B'), ('C'), ('D'), ('E'), ('F'), ('G')) d(rating)
LEFT JOIN (SELECT rating, avg(per_m2) AS mean_per_m2, stddev_samp(per_m2) AS std_per_m2, count(*) AS rows
           FROM enriched WHERE per_m2 IS NOT NULL GROUP BY rating) s USING (rating)
