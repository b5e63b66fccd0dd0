WITH reported AS (
    SELECT building_id, energy, unit, CAST(date + to_hours(hour) AS TIMESTAMP) AS ts_h, consumption FROM hourly
),
grid AS (
    SELECT building_id, energy, unit, mean, unnest(generate_series(first_h, last_h, INTERVAL 1 HOUR)) AS ts_h
    FROM (SELECT building_id, energy, unit, min(ts_h) AS first_h, max(ts_h) AS last_h, avg(consumption) AS mean
          FROM reported GROUP BY ALL)
),
near AS (
    SELECT g.*, r.consumption AS own,
           last_value(r.ts_h IGNORE NULLS) OVER f AS t0, last_value(r.consumption IGNORE NULLS) OVER f AS v0,
           first_value(r.ts_h IGNORE NULLS) OVER b AS t1, first_value(r.consumption IGNORE NULLS) OVER b AS v1
    FROM grid g LEFT JOIN reported r USING (building_id, energy, unit, ts_h)
    WINDOW f AS (PARTITION BY g.building_id, g.energy, g.unit, isodow(g.ts_h), hour(g.ts_h) ORDER BY g.ts_h
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           b AS (PARTITION BY g.building_id, g.energy, g.unit, isodow(g.ts_h), hour(g.ts_h) ORDER BY g.ts_h
                 ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT building_id, energy, unit, ts_h,
       coalesce(own, v0 + (v1 - v0) * epoch(ts_h - t0) / epoch(t1 - t0), v0, v1, mean) AS consumption, own IS NULL AS filled
FROM near
