SELECT h.building_id, h.energy, h.date AS period,
       sum(CAST(round(h.consumption * 100) AS BIGINT)) / 100.0 AS consumption,
       CAST(sum(round(CAST(h.consumption AS DECIMAL(14,2)) * CAST(t.unit_price AS DECIMAL(24,12)), 3)) AS DOUBLE) AS cost
FROM hourly h JOIN tariffs t ON t.energy = h.energy AND h.date BETWEEN t.valid_from AND t.valid_to
GROUP BY ALL
