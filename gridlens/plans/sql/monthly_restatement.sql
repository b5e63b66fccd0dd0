WITH states AS (
    SELECT *, 'now' AS state FROM reasoned WHERE reason IS NULL
    UNION ALL
    SELECT *, 'close' FROM reasoned
    WHERE reason IS NULL AND received_at < CAST(date_trunc('month', ts) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMPTZ)
),
hours AS (
    SELECT state, building_id, energy, unit, CAST(ts AS DATE) AS date, hour(ts) AS hour,
           (2 * sum(CAST(round(value * 10000) AS BIGINT)) + 100 * count(*)) // (200 * count(*)) AS c
    FROM (SELECT * FROM states
          QUALIFY row_number() OVER (PARTITION BY state, building_id, ts, energy, unit ORDER BY received_at DESC, value) = 1)
    GROUP BY ALL
)
SELECT building_id, energy, unit, CAST(date_trunc('month', date) AS DATE) AS month,
       sum(c) FILTER (state = 'close') / 100.0 AS consumption_at_close, sum(c) FILTER (state = 'now') / 100.0 AS consumption_now,
       (sum(c) FILTER (state = 'now') - sum(c) FILTER (state = 'close')) / 100.0 AS change,
       count(*) FILTER (state = 'close') AS hours_at_close, count(*) FILTER (state = 'now') AS hours_now
FROM hours GROUP BY ALL
