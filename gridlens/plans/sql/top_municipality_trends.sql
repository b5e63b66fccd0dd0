SELECT m.municipality, m.month, m.total, r.rank FROM (SELECT municipality, date_trunc('month', date) AS month, sum(CAST(round(consumption * 100) AS BIGINT)) / 100.0 AS total FROM enriched WHERE municipality IS NOT NULL GROUP BY ALL) m
JOIN (SELECT municipality, CAST(row_number() OVER (ORDER BY sum(CAST(round(total * 100) AS BIGINT)) DESC, municipality) AS INTEGER) AS rank
      FROM (SELECT municipality, date_trunc('month', date) AS month, sum(CAST(round(consumption * 100) AS BIGINT)) / 100.0 AS total FROM enriched WHERE municipality IS NOT NULL GROUP BY ALL) GROUP BY municipality QUALIFY rank <= 6) r USING (municipality)
