WITH priced AS (
    SELECT h.*, year(date) AS y, (SELECT arg_max(unit_price, valid_from) FROM tariffs t
                                  WHERE t.energy = h.energy AND h.date BETWEEN valid_from AND valid_to) AS price
    FROM hourly h WHERE year(date) IN (2023, 2024)
),
months AS (
    SELECT building_id, energy, unit, CAST(month(date) AS INTEGER) AS month,
           count(*) FILTER (y = 2023) AS h0, coalesce(sum(consumption) FILTER (y = 2023), 0) AS q0,
           coalesce(sum(consumption * price) FILTER (y = 2023), 0) AS c0,
           count(*) FILTER (y = 2024) AS h1, coalesce(sum(consumption) FILTER (y = 2024), 0) AS q1,
           coalesce(sum(consumption * price) FILTER (y = 2024), 0) AS c1
    FROM priced WHERE price IS NOT NULL GROUP BY ALL
),
effects AS (
    SELECT *, CASE WHEN h0 = 0 OR h1 = 0 THEN c1 - c0 ELSE (h1 - h0) * c0 / h0 END AS by_hours,
           CASE WHEN h0 = 0 OR h1 = 0 THEN 0
                WHEN q0 = 0 OR q1 = 0 THEN c1 - c0 - (h1 - h0) * c0 / h0
                ELSE (q1 - h1 * q0 / h0) * c0 / q0 END AS by_use
    FROM months
)
SELECT building_id, energy, unit, month, c0 AS cost_2023, c1 AS cost_2024, by_hours AS hours_effect,
       by_use AS use_effect, c1 - c0 - by_hours - by_use AS price_effect
FROM effects
