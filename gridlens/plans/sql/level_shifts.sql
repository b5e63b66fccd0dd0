WITH days AS (
    SELECT building_id, building_type, energy, unit, date, avg(consumption) AS level
    FROM hourly JOIN buildings USING (building_id) GROUP BY ALL
),
indexed AS (
    SELECT building_id, energy, unit, date, level / peers AS x
    FROM (SELECT *, avg(level) OVER (PARTITION BY building_type, energy, unit, date) AS peers FROM days) WHERE peers <> 0
),
splits AS (
    SELECT building_id, energy, unit, date, avg(x) OVER past AS before, avg(x) OVER rest AS after,
           (var_pop(x) OVER past) * (count(*) OVER past) + (var_pop(x) OVER rest) * (count(*) OVER rest) AS left_over,
           (var_pop(x) OVER meter) * (count(*) OVER meter) AS squares, count(*) OVER past AS n0, count(*) OVER rest AS n1
    FROM indexed
    WINDOW meter AS (PARTITION BY building_id, energy, unit),
           past AS (PARTITION BY building_id, energy, unit ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           rest AS (PARTITION BY building_id, energy, unit ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT building_id, energy, unit, date AS shift_date, before, after, 1 - left_over / squares AS explained
FROM splits WHERE n0 >= 7 AND n1 >= 7 AND squares > 1e-18
QUALIFY row_number() OVER (PARTITION BY building_id, energy, unit ORDER BY round(left_over / squares, 10), date) = 1
