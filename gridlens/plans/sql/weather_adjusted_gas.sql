WITH days AS (
    SELECT h.building_id, year(h.date) AS y, h.use, greatest(0, 18 - w.t) AS cold
    FROM (SELECT building_id, date, 24 * avg(consumption) AS use FROM hourly
          WHERE energy = 'gaz' AND unit = 'kWh' GROUP BY ALL) h
    JOIN buildings b USING (building_id)
    JOIN (SELECT municipality, CAST(ts_h AS DATE) AS date, avg(temperature) AS t FROM weather GROUP BY ALL) w
      ON w.municipality = b.municipality AND w.date = h.date AND w.t IS NOT NULL
),
lines AS (
    SELECT building_id, count(*) AS n, CASE WHEN count(DISTINCT cold) > 1 THEN regr_slope(use, cold) END AS slope,
           CASE WHEN count(DISTINCT cold) > 1 THEN regr_intercept(use, cold) END AS start
    FROM days WHERE y = 2023 GROUP BY building_id
)
SELECT building_id, coalesce(any_value(n), 0) AS days_2023, count(*) AS days_2024, sum(use) AS actual,
       sum(start + slope * cold) AS expected,
       CASE WHEN sum(start + slope * cold) > 0 THEN sum(use) / sum(start + slope * cold) END AS ratio
FROM days LEFT JOIN lines USING (building_id) WHERE y = 2024 GROUP BY building_id
