SELECT building_id, energy, unit, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour,
       ((2 * sum(CAST(round(value * 10000) AS BIGINT)) + 100 * count(*)) // (200 * count(*))) / 100.0 AS consumption
FROM (SELECT * FROM reasoned WHERE reason IS NULL
      QUALIFY row_number() OVER (PARTITION BY building_id, ts, energy, unit ORDER BY received_at DESC, value) = 1)
GROUP BY ALL
