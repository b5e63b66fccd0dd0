SELECT building_id, energy, count(DISTINCT date) AS days, count(*) AS hours,
       ((2 * 10000 * count(*) + 24 * count(DISTINCT date)) // (2 * 24 * count(DISTINCT date))) / 100.0 AS completeness
FROM hourly GROUP BY building_id, energy
