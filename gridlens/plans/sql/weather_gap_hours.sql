SELECT municipality, min(ts_h) AS first_hour, max(ts_h) AS last_hour, count(*) AS hours_present,
       CAST(date_diff('hour', min(ts_h), max(ts_h)) + 1 - count(*) AS BIGINT) AS hours_missing
FROM whourly GROUP BY municipality
