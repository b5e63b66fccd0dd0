SELECT building_id, energy, unit, min(ts_h) AS start_ts, max(ts_h) AS end_ts, count(*) AS hours,
       sum(consumption) AS consumption, sum(usual) AS usual
FROM (SELECT *, ts_h - to_hours(row_number() OVER (PARTITION BY building_id, energy, unit ORDER BY ts_h)) AS run
      FROM (SELECT *, CAST(date + to_hours(hour) AS TIMESTAMP) AS ts_h, avg(consumption) OVER slot AS usual,
                   stddev_samp(consumption) OVER slot AS sd
            FROM hourly WINDOW slot AS (PARTITION BY building_id, energy, unit, isodow(date), hour))
      WHERE sd > 0 AND (consumption - usual) / sd < -2)
GROUP BY building_id, energy, unit, run
