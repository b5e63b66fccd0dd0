SELECT h.building_id, h.energy, h.unit, h.date, h.hour, h.consumption, (h.consumption - b.mean) / b.sd AS zscore
FROM hourly h
JOIN (SELECT building_id, energy, unit, avg(consumption) AS mean, stddev_samp(consumption) AS sd
      FROM hourly WHERE date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' GROUP BY ALL) b USING (building_id, energy, unit)
WHERE h.date >= DATE '2024-01-01' AND b.sd > 0 AND (h.consumption - b.mean) / b.sd > 3
