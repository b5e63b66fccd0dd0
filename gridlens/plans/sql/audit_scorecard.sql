WITH zs AS (SELECT e.*, CASE WHEN s.sd <> 0 THEN (e.consumption - s.mu) / s.sd END AS zscore
       FROM enriched e JOIN (SELECT building_id, avg(consumption) AS mu, stddev_samp(consumption) AS sd FROM enriched GROUP BY building_id) s
       USING (building_id)),
gz AS (SELECT *, CASE rating WHEN 'A' THEN 50 WHEN 'B' THEN 90 WHEN 'C' THEN 150 WHEN 'D' THEN 230 WHEN 'E' THEN 330 WHEN 'F' THEN 450 WHEN 'G' THEN 600 END AS rating_ref, per_m2 - (CASE rating WHEN 'A' THEN 50 WHEN 'B' THEN 90 WHEN 'C' THEN 150 WHEN 'D' THEN 230 WHEN 'E' THEN 330 WHEN 'F' THEN 450 WHEN 'G' THEN 600 END) AS gap FROM zs), sc AS (SELECT building_id, name, building_type, municipality, count(*) FILTER (WHERE abs(zscore) > 3) AS spikes,
       avg(per_m2) AS mean_per_m2, avg(cost) AS mean_cost, avg(gap) AS mean_gap FROM gz
       WHERE name IS NOT NULL AND building_type IS NOT NULL AND municipality IS NOT NULL GROUP BY ALL)
SELECT * FROM sc
