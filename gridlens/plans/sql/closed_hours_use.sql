WITH priced AS (
    SELECT h.*, hour IN (23, 0, 1, 2, 3, 4, 5) OR (building_type IN ('ecole', 'mairie') AND isodow(date) > 5) AS closed,
           (SELECT arg_max(unit_price, valid_from) FROM tariffs t
            WHERE t.energy = h.energy AND h.date BETWEEN valid_from AND valid_to) AS price
    FROM hourly h JOIN buildings USING (building_id)
)
SELECT building_id, energy, unit, coalesce(sum(consumption) FILTER (closed), 0) AS closed_consumption,
       coalesce(sum(consumption) FILTER (closed), 0) / nullif(sum(consumption), 0) AS share,
       avg(consumption) FILTER (closed) / nullif(avg(consumption) FILTER (NOT closed), 0) AS level_ratio,
       coalesce(sum(consumption * price) FILTER (closed), 0) AS closed_cost
FROM priced GROUP BY building_id, energy, unit
