SELECT energy, count(*) AS count,
       sign(sum(u)) * ((2 * abs(sum(u)) + 100 * count(*)) // (200 * count(*))) / 100.0 AS mean,
       round(stddev_samp(value), 2) AS std, round(min(value), 2) AS min, round(max(value), 2) AS max,
       round(median(value), 2) AS median
FROM (SELECT energy, value, CAST(round(value * 10000) AS HUGEINT) AS u FROM parsed WHERE value IS NOT NULL)
GROUP BY energy
