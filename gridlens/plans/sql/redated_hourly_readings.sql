WITH dated AS (
    SELECT building_id, energy, unit, value, received_at AT TIME ZONE 'UTC' AS arrival,
           list_filter([try_strptime(t, '%Y-%m-%d %H:%M:%S'), try_strptime(t, '%Y-%m-%dT%H:%M:%S'),
                        try_strptime(t, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M']),
                        try_strptime(t, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M'])], lambda x: x IS NOT NULL) AS times
    FROM (SELECT *, trim(ts_raw, ' ' || chr(9)) AS t FROM parsed WHERE ts IS NOT NULL) WHERE value BETWEEN 0 AND 10000
),
chosen AS (
    SELECT building_id, energy, unit, ts, min(value) AS value
    FROM (SELECT *, coalesce(list_max(list_filter(times, lambda x: x <= arrival)), list_min(times)) AS ts FROM dated)
    GROUP BY building_id, energy, unit, ts
)
SELECT building_id, energy, unit, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour,
       ((2 * sum(CAST(round(value * 10000) AS BIGINT)) + 100 * count(*)) // (200 * count(*))) / 100.0 AS consumption
FROM chosen GROUP BY ALL
