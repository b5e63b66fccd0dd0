SELECT building_id, energy, count(*) AS rows, count(*) FILTER (WHERE d > 86400000000) AS late_rows,
       CAST(floor(max(d) / 1000000) AS BIGINT) AS max_delay_s, count(*) FILTER (WHERE d < 0) AS negative_delay_rows
FROM (SELECT building_id, energy, epoch_us(received_at) - epoch_us(ts) AS d FROM parsed WHERE ts IS NOT NULL)
GROUP BY building_id, energy
