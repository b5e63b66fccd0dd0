SELECT municipality, count(*) FILTER (WHERE minute(ts) <> 0 OR second(ts) <> 0) AS off_grid, count(*) AS total
FROM wparsed WHERE ts IS NOT NULL GROUP BY municipality HAVING off_grid > 0
