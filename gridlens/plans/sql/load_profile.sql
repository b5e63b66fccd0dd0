SELECT hour, CAST(isodow(date) - 1 AS INTEGER) AS weekday, avg(consumption) AS mean FROM enriched GROUP BY ALL
