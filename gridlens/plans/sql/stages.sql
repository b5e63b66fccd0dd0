-- Stage tables as DuckDB common table expressions over the raw tables
-- buildings, readings_raw, weather_raw and tariffs. Each query file is a final
-- SELECT over these names; both are joined as "WITH <stages> <query>".
parsed AS (
    SELECT r.*,
           CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?')
                THEN try_strptime(t, ['%Y-%m-%d %H:%M:%S', '%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M',
                                      '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%Y-%m-%dT%H:%M:%S'])
           END AS ts,
           CASE WHEN regexp_full_match(n, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(n AS DOUBLE))
                THEN TRY_CAST(n AS DOUBLE) END AS value
    FROM (SELECT *, trim(ts_raw, ' ' || chr(9)) AS t,
                 replace(regexp_replace(value_raw, '^\s+|\s+$', '', 'g'), ',', '.') AS n
          FROM readings_raw) r
),
reasoned AS (
    SELECT *, CASE WHEN ts IS NULL THEN 'bad_timestamp'
                   WHEN value IS NULL THEN 'non_numeric'
                   WHEN value < 0 THEN 'negative'
                   WHEN value > 10000 THEN 'above_10000' END AS reason
    FROM parsed
),
clean AS (
    SELECT building_id, energy, unit, ts, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour,
           min(value) AS value
    FROM reasoned WHERE reason IS NULL
    GROUP BY building_id, energy, unit, ts
),
hourly AS (
    SELECT building_id, energy, unit, date, hour,
           ((2 * sum(CAST(round(value * 10000) AS BIGINT)) + 100 * count(*)) // (200 * count(*))) / 100.0 AS consumption
    FROM clean GROUP BY building_id, energy, unit, date, hour
),
wparsed AS (
    SELECT municipality,
           CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?')
                THEN try_strptime(t, ['%Y-%m-%d %H:%M:%S', '%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M',
                                      '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%Y-%m-%dT%H:%M:%S'])
           END AS ts,
           temperature AS temperature_text,
           CASE WHEN regexp_full_match(n, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(n AS DOUBLE))
                THEN TRY_CAST(n AS DOUBLE) END AS temperature_value,
           humidity AS humidity_raw, solar AS solar_raw, wind, rain
    FROM (SELECT *, trim(ts_raw, ' ' || chr(9)) AS t,
                 replace(regexp_replace(temperature, '^\s+|\s+$', '', 'g'), ',', '.') AS n
          FROM weather_raw)
),
wrepaired AS (
    SELECT DISTINCT municipality, ts,
           CASE WHEN temperature_value BETWEEN -40 AND 50 THEN temperature_value END AS temperature,
           CASE WHEN humidity_raw < 0 THEN 0.0 WHEN humidity_raw > 100 THEN 100.0 ELSE humidity_raw END AS humidity,
           CASE WHEN solar_raw < 0 THEN 0.0 ELSE solar_raw END AS solar,
           wind, rain
    FROM wparsed WHERE ts IS NOT NULL
),
whourly AS (
    SELECT municipality, date_trunc('hour', ts) AS ts_h,
           CAST(avg(CAST(temperature AS DECIMAL(24,10))) AS DOUBLE) AS temperature,
           CAST(avg(CAST(humidity AS DECIMAL(24,10))) AS DOUBLE) AS humidity,
           CAST(avg(CAST(solar AS DECIMAL(24,10))) AS DOUBLE) AS solar,
           CAST(avg(CAST(wind AS DECIMAL(24,10))) AS DOUBLE) AS wind,
           CAST(sum(CAST(rain AS DECIMAL(24,10))) AS DOUBLE) AS rain, count(*) AS observations
    FROM wrepaired GROUP BY ALL
),
wpos AS (
    SELECT *, row_number() OVER (PARTITION BY municipality ORDER BY ts_h) AS i FROM whourly
),
wedges AS (
    SELECT *,
      last_value(CASE WHEN temperature IS NOT NULL THEN i END IGNORE NULLS) OVER f AS t_i0,
      last_value(temperature IGNORE NULLS) OVER f AS t_v0,
      first_value(CASE WHEN temperature IS NOT NULL THEN i END IGNORE NULLS) OVER b AS t_i1,
      first_value(temperature IGNORE NULLS) OVER b AS t_v1,
      last_value(CASE WHEN humidity IS NOT NULL THEN i END IGNORE NULLS) OVER f AS h_i0,
      last_value(humidity IGNORE NULLS) OVER f AS h_v0,
      first_value(CASE WHEN humidity IS NOT NULL THEN i END IGNORE NULLS) OVER b AS h_i1,
      first_value(humidity IGNORE NULLS) OVER b AS h_v1,
      last_value(CASE WHEN solar IS NOT NULL THEN i END IGNORE NULLS) OVER f AS s_i0,
      last_value(solar IGNORE NULLS) OVER f AS s_v0,
      first_value(CASE WHEN solar IS NOT NULL THEN i END IGNORE NULLS) OVER b AS s_i1,
      first_value(solar IGNORE NULLS) OVER b AS s_v1,
      last_value(CASE WHEN wind IS NOT NULL THEN i END IGNORE NULLS) OVER f AS w_i0,
      last_value(wind IGNORE NULLS) OVER f AS w_v0,
      first_value(CASE WHEN wind IS NOT NULL THEN i END IGNORE NULLS) OVER b AS w_i1,
      first_value(wind IGNORE NULLS) OVER b AS w_v1,
      last_value(rain IGNORE NULLS) OVER f AS r_v0,
      first_value(rain IGNORE NULLS) OVER b AS r_v1
    FROM wpos
    WINDOW f AS (PARTITION BY municipality ORDER BY ts_h ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           b AS (PARTITION BY municipality ORDER BY ts_h ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
weather AS (
    SELECT municipality, ts_h,
      coalesce(temperature, CASE WHEN t_i0 IS NOT NULL AND t_i1 IS NOT NULL THEN t_v0 + (t_v1 - t_v0) * (i - t_i0) / (t_i1 - t_i0) END, t_v0, t_v1) AS temperature,
      coalesce(humidity, CASE WHEN h_i0 IS NOT NULL AND h_i1 IS NOT NULL THEN h_v0 + (h_v1 - h_v0) * (i - h_i0) / (h_i1 - h_i0) END, h_v0, h_v1) AS humidity,
      coalesce(solar, CASE WHEN s_i0 IS NOT NULL AND s_i1 IS NOT NULL THEN s_v0 + (s_v1 - s_v0) * (i - s_i0) / (s_i1 - s_i0) END, s_v0, s_v1) AS solar,
      coalesce(wind, CASE WHEN w_i0 IS NOT NULL AND w_i1 IS NOT NULL THEN w_v0 + (w_v1 - w_v0) * (i - w_i0) / (w_i1 - w_i0) END, w_v0, w_v1) AS wind,
      coalesce(rain, r_v0, r_v1) AS rain,
      CAST(ts_h AS DATE) AS day, CAST(month(ts_h) AS INTEGER) AS month,
      CASE WHEN month(ts_h) IN (12, 1, 2) THEN 'Hiver' WHEN month(ts_h) IN (3, 4, 5) THEN 'Printemps'
           WHEN month(ts_h) IN (6, 7, 8) THEN 'Ete' ELSE 'Automne' END AS season,
      CAST(isodow(ts_h) - 1 AS INTEGER) AS weekday
    FROM wedges
),
joined AS (
    SELECT h.*, CAST(h.date + to_hours(h.hour) AS TIMESTAMP) AS ts_h,
           b.name, b.building_type, b.municipality, b.area_m2, b.year_built, b.rating, b.occupants,
           w.temperature, w.humidity, w.solar, w.wind, w.rain, t.valid_from, t.unit_price,
           CAST(round(h.consumption * 100) AS BIGINT) AS c
    FROM hourly h
    LEFT JOIN buildings b USING (building_id)
    LEFT JOIN weather w ON w.municipality = b.municipality AND w.ts_h = CAST(h.date + to_hours(h.hour) AS TIMESTAMP)
    JOIN tariffs t ON t.energy = h.energy AND h.date BETWEEN t.valid_from AND t.valid_to
),
typemeans AS (
    SELECT building_type, sum(c) AS s, count(*) AS n FROM joined
    WHERE building_type IS NOT NULL GROUP BY building_type
),
enriched AS (
    SELECT j.building_id, j.energy, j.unit, j.date, j.hour, j.ts_h, j.consumption,
           j.name, j.building_type, j.municipality, j.area_m2, j.year_built, j.rating, j.occupants,
           j.temperature, j.humidity, j.solar, j.wind, j.rain, j.valid_from, j.unit_price,
           CAST(round(CAST(j.consumption AS DECIMAL(14,2)) * CAST(j.unit_price AS DECIMAL(24,12)), 3) AS DOUBLE) AS cost,
           CASE WHEN j.occupants > 0 THEN ((20 * j.c + j.occupants) // (2 * j.occupants)) / 1000.0 END AS per_occupant,
           CASE WHEN j.area_m2 > 0 THEN ((20 * j.c + j.area_m2) // (2 * j.area_m2)) / 1000.0 END AS per_m2,
           CASE WHEN j.area_m2 > 0 THEN ((20 * j.c + j.area_m2) // (2 * j.area_m2)) / 1000.0 END AS ipe,
           CASE WHEN m.n IS NOT NULL THEN
                sign(CAST(j.c AS HUGEINT) * m.n - m.s) *
                ((2 * abs(10 * (CAST(j.c AS HUGEINT) * m.n - m.s)) + m.n) // (2 * m.n)) / 1000.0
           END AS type_deviation,
           CASE WHEN month(j.ts_h) IN (12, 1, 2) THEN 'Hiver' WHEN month(j.ts_h) IN (3, 4, 5) THEN 'Printemps'
                WHEN month(j.ts_h) IN (6, 7, 8) THEN 'Ete' ELSE 'Automne' END AS season,
           CAST(month(j.ts_h) AS INTEGER) AS month, CAST(year(j.ts_h) AS INTEGER) AS year,
           CAST(isodow(j.ts_h) - 1 AS INTEGER) AS weekday
    FROM joined j LEFT JOIN typemeans m USING (building_type)
)
