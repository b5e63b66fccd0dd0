WITH q AS (SELECT building_type, count(*) AS n, quantile_cont(consumption, 0.25) AS q1, quantile_cont(consumption, 0.5) AS median,
                  quantile_cont(consumption, 0.75) AS q3 FROM enriched
           WHERE building_type IS NOT NULL AND consumption IS NOT NULL GROUP BY building_type)
SELECT q.building_type, q.n, q.q1, q.median, q.q3,
       min(e.consumption) FILTER (WHERE e.consumption >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(e.consumption) FILTER (WHERE e.consumption <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE e.consumption < q.q1 - 1.5 * (q.q3 - q.q1) OR e.consumption > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN enriched e USING (building_type) GROUP BY q.building_type, q.n, q.q1, q.median, q.q3
