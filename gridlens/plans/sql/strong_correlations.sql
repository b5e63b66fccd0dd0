WITH ft AS (SELECT building_id, ts_h, avg(consumption) FILTER (WHERE energy = 'electricite') AS electricite,
        avg(consumption) FILTER (WHERE energy = 'gaz') AS gaz, avg(consumption) FILTER (WHERE energy = 'eau') AS eau,
        max(temperature) AS temperature, max(humidity) AS humidity, max(solar) AS solar, max(wind) AS wind,
        max(area_m2) AS area_m2, max(occupants) AS occupants, max(year_built) AS year_built
 FROM enriched GROUP BY building_id, ts_h), m AS (SELECT 'electricite' AS var1, 'electricite' AS var2, round_even(CASE WHEN isnan(corr(electricite, electricite)) THEN NULL ELSE corr(electricite, electricite) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'electricite' AS var1, 'gaz' AS var2, round_even(CASE WHEN isnan(corr(gaz, electricite)) THEN NULL ELSE corr(gaz, electricite) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'electricite' AS var1, 'eau' AS var2, round_even(CASE WHEN isnan(corr(eau, electricite)) THEN NULL ELSE corr(eau, electricite) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'electricite' AS var1, 'temperature' AS var2, round_even(CASE WHEN isnan(corr(temperature, electricite)) THEN NULL ELSE corr(temperature, electricite) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'electricite' AS var1, 'humidity' AS var2, round_even(CASE WHEN isnan(corr(humidity, electricite)) THEN NULL ELSE corr(humidity, electricite) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'electricite' AS var1, 'solar' AS var2, round_even(CASE WHEN isnan(corr(solar, electricite)) THEN NULL ELSE corr(solar, electricite) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'electricite' AS var1, 'wind' AS var2, round_even(CASE WHEN isnan(corr(wind, electricite)) THEN NULL ELSE corr(wind, electricite) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'electricite' AS var1, 'area_m2' AS var2, round_even(CASE WHEN isnan(corr(area_m2, electricite)) THEN NULL ELSE corr(area_m2, electricite) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'electricite' AS var1, 'occupants' AS var2, round_even(CASE WHEN isnan(corr(occupants, electricite)) THEN NULL ELSE corr(occupants, electricite) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'electricite' AS var1, 'year_built' AS var2, round_even(CASE WHEN isnan(corr(year_built, electricite)) THEN NULL ELSE corr(year_built, electricite) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'gaz' AS var1, 'electricite' AS var2, round_even(CASE WHEN isnan(corr(electricite, gaz)) THEN NULL ELSE corr(electricite, gaz) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'gaz' AS var1, 'gaz' AS var2, round_even(CASE WHEN isnan(corr(gaz, gaz)) THEN NULL ELSE corr(gaz, gaz) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'gaz' AS var1, 'eau' AS var2, round_even(CASE WHEN isnan(corr(eau, gaz)) THEN NULL ELSE corr(eau, gaz) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'gaz' AS var1, 'temperature' AS var2, round_even(CASE WHEN isnan(corr(temperature, gaz)) THEN NULL ELSE corr(temperature, gaz) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'gaz' AS var1, 'humidity' AS var2, round_even(CASE WHEN isnan(corr(humidity, gaz)) THEN NULL ELSE corr(humidity, gaz) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'gaz' AS var1, 'solar' AS var2, round_even(CASE WHEN isnan(corr(solar, gaz)) THEN NULL ELSE corr(solar, gaz) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'gaz' AS var1, 'wind' AS var2, round_even(CASE WHEN isnan(corr(wind, gaz)) THEN NULL ELSE corr(wind, gaz) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'gaz' AS var1, 'area_m2' AS var2, round_even(CASE WHEN isnan(corr(area_m2, gaz)) THEN NULL ELSE corr(area_m2, gaz) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'gaz' AS var1, 'occupants' AS var2, round_even(CASE WHEN isnan(corr(occupants, gaz)) THEN NULL ELSE corr(occupants, gaz) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'gaz' AS var1, 'year_built' AS var2, round_even(CASE WHEN isnan(corr(year_built, gaz)) THEN NULL ELSE corr(year_built, gaz) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'eau' AS var1, 'electricite' AS var2, round_even(CASE WHEN isnan(corr(electricite, eau)) THEN NULL ELSE corr(electricite, eau) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'eau' AS var1, 'gaz' AS var2, round_even(CASE WHEN isnan(corr(gaz, eau)) THEN NULL ELSE corr(gaz, eau) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'eau' AS var1, 'eau' AS var2, round_even(CASE WHEN isnan(corr(eau, eau)) THEN NULL ELSE corr(eau, eau) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'eau' AS var1, 'temperature' AS var2, round_even(CASE WHEN isnan(corr(temperature, eau)) THEN NULL ELSE corr(temperature, eau) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'eau' AS var1, 'humidity' AS var2, round_even(CASE WHEN isnan(corr(humidity, eau)) THEN NULL ELSE corr(humidity, eau) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'eau' AS var1, 'solar' AS var2, round_even(CASE WHEN isnan(corr(solar, eau)) THEN NULL ELSE corr(solar, eau) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'eau' AS var1, 'wind' AS var2, round_even(CASE WHEN isnan(corr(wind, eau)) THEN NULL ELSE corr(wind, eau) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'eau' AS var1, 'area_m2' AS var2, round_even(CASE WHEN isnan(corr(area_m2, eau)) THEN NULL ELSE corr(area_m2, eau) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'eau' AS var1, 'occupants' AS var2, round_even(CASE WHEN isnan(corr(occupants, eau)) THEN NULL ELSE corr(occupants, eau) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'eau' AS var1, 'year_built' AS var2, round_even(CASE WHEN isnan(corr(year_built, eau)) THEN NULL ELSE corr(year_built, eau) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'temperature' AS var1, 'electricite' AS var2, round_even(CASE WHEN isnan(corr(electricite, temperature)) THEN NULL ELSE corr(electricite, temperature) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'temperature' AS var1, 'gaz' AS var2, round_even(CASE WHEN isnan(corr(gaz, temperature)) THEN NULL ELSE corr(gaz, temperature) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'temperature' AS var1, 'eau' AS var2, round_even(CASE WHEN isnan(corr(eau, temperature)) THEN NULL ELSE corr(eau, temperature) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'temperature' AS var1, 'temperature' AS var2, round_even(CASE WHEN isnan(corr(temperature, temperature)) THEN NULL ELSE corr(temperature, temperature) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'temperature' AS var1, 'humidity' AS var2, round_even(CASE WHEN isnan(corr(humidity, temperature)) THEN NULL ELSE corr(humidity, temperature) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'temperature' AS var1, 'solar' AS var2, round_even(CASE WHEN isnan(corr(solar, temperature)) THEN NULL ELSE corr(solar, temperature) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'temperature' AS var1, 'wind' AS var2, round_even(CASE WHEN isnan(corr(wind, temperature)) THEN NULL ELSE corr(wind, temperature) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'temperature' AS var1, 'area_m2' AS var2, round_even(CASE WHEN isnan(corr(area_m2, temperature)) THEN NULL ELSE corr(area_m2, temperature) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'temperature' AS var1, 'occupants' AS var2, round_even(CASE WHEN isnan(corr(occupants, temperature)) THEN NULL ELSE corr(occupants, temperature) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'temperature' AS var1, 'year_built' AS var2, round_even(CASE WHEN isnan(corr(year_built, temperature)) THEN NULL ELSE corr(year_built, temperature) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'humidity' AS var1, 'electricite' AS var2, round_even(CASE WHEN isnan(corr(electricite, humidity)) THEN NULL ELSE corr(electricite, humidity) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'humidity' AS var1, 'gaz' AS var2, round_even(CASE WHEN isnan(corr(gaz, humidity)) THEN NULL ELSE corr(gaz, humidity) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'humidity' AS var1, 'eau' AS var2, round_even(CASE WHEN isnan(corr(eau, humidity)) THEN NULL ELSE corr(eau, humidity) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'humidity' AS var1, 'temperature' AS var2, round_even(CASE WHEN isnan(corr(temperature, humidity)) THEN NULL ELSE corr(temperature, humidity) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'humidity' AS var1, 'humidity' AS var2, round_even(CASE WHEN isnan(corr(humidity, humidity)) THEN NULL ELSE corr(humidity, humidity) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'humidity' AS var1, 'solar' AS var2, round_even(CASE WHEN isnan(corr(solar, humidity)) THEN NULL ELSE corr(solar, humidity) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'humidity' AS var1, 'wind' AS var2, round_even(CASE WHEN isnan(corr(wind, humidity)) THEN NULL ELSE corr(wind, humidity) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'humidity' AS var1, 'area_m2' AS var2, round_even(CASE WHEN isnan(corr(area_m2, humidity)) THEN NULL ELSE corr(area_m2, humidity) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'humidity' AS var1, 'occupants' AS var2, round_even(CASE WHEN isnan(corr(occupants, humidity)) THEN NULL ELSE corr(occupants, humidity) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'humidity' AS var1, 'year_built' AS var2, round_even(CASE WHEN isnan(corr(year_built, humidity)) THEN NULL ELSE corr(year_built, humidity) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'solar' AS var1, 'electricite' AS var2, round_even(CASE WHEN isnan(corr(electricite, solar)) THEN NULL ELSE corr(electricite, solar) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'solar' AS var1, 'gaz' AS var2, round_even(CASE WHEN isnan(corr(gaz, solar)) THEN NULL ELSE corr(gaz, solar) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'solar' AS var1, 'eau' AS var2, round_even(CASE WHEN isnan(corr(eau, solar)) THEN NULL ELSE corr(eau, solar) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'solar' AS var1, 'temperature' AS var2, round_even(CASE WHEN isnan(corr(temperature, solar)) THEN NULL ELSE corr(temperature, solar) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'solar' AS var1, 'humidity' AS var2, round_even(CASE WHEN isnan(corr(humidity, solar)) THEN NULL ELSE corr(humidity, solar) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'solar' AS var1, 'solar' AS var2, round_even(CASE WHEN isnan(corr(solar, solar)) THEN NULL ELSE corr(solar, solar) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'solar' AS var1, 'wind' AS var2, round_even(CASE WHEN isnan(corr(wind, solar)) THEN NULL ELSE corr(wind, solar) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'solar' AS var1, 'area_m2' AS var2, round_even(CASE WHEN isnan(corr(area_m2, solar)) THEN NULL ELSE corr(area_m2, solar) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'solar' AS var1, 'occupants' AS var2, round_even(CASE WHEN isnan(corr(occupants, solar)) THEN NULL ELSE corr(occupants, solar) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'solar' AS var1, 'year_built' AS var2, round_even(CASE WHEN isnan(corr(year_built, solar)) THEN NULL ELSE corr(year_built, solar) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'wind' AS var1, 'electricite' AS var2, round_even(CASE WHEN isnan(corr(electricite, wind)) THEN NULL ELSE corr(electricite, wind) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'wind' AS var1, 'gaz' AS var2, round_even(CASE WHEN isnan(corr(gaz, wind)) THEN NULL ELSE corr(gaz, wind) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'wind' AS var1, 'eau' AS var2, round_even(CASE WHEN isnan(corr(eau, wind)) THEN NULL ELSE corr(eau, wind) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'wind' AS var1, 'temperature' AS var2, round_even(CASE WHEN isnan(corr(temperature, wind)) THEN NULL ELSE corr(temperature, wind) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'wind' AS var1, 'humidity' AS var2, round_even(CASE WHEN isnan(corr(humidity, wind)) THEN NULL ELSE corr(humidity, wind) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'wind' AS var1, 'solar' AS var2, round_even(CASE WHEN isnan(corr(solar, wind)) THEN NULL ELSE corr(solar, wind) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'wind' AS var1, 'wind' AS var2, round_even(CASE WHEN isnan(corr(wind, wind)) THEN NULL ELSE corr(wind, wind) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'wind' AS var1, 'area_m2' AS var2, round_even(CASE WHEN isnan(corr(area_m2, wind)) THEN NULL ELSE corr(area_m2, wind) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'wind' AS var1, 'occupants' AS var2, round_even(CASE WHEN isnan(corr(occupants, wind)) THEN NULL ELSE corr(occupants, wind) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'wind' AS var1, 'year_built' AS var2, round_even(CASE WHEN isnan(corr(year_built, wind)) THEN NULL ELSE corr(year_built, wind) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'area_m2' AS var1, 'electricite' AS var2, round_even(CASE WHEN isnan(corr(electricite, area_m2)) THEN NULL ELSE corr(electricite, area_m2) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'area_m2' AS var1, 'gaz' AS var2, round_even(CASE WHEN isnan(corr(gaz, area_m2)) THEN NULL ELSE corr(gaz, area_m2) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'area_m2' AS var1, 'eau' AS var2, round_even(CASE WHEN isnan(corr(eau, area_m2)) THEN NULL ELSE corr(eau, area_m2) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'area_m2' AS var1, 'temperature' AS var2, round_even(CASE WHEN isnan(corr(temperature, area_m2)) THEN NULL ELSE corr(temperature, area_m2) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'area_m2' AS var1, 'humidity' AS var2, round_even(CASE WHEN isnan(corr(humidity, area_m2)) THEN NULL ELSE corr(humidity, area_m2) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'area_m2' AS var1, 'solar' AS var2, round_even(CASE WHEN isnan(corr(solar, area_m2)) THEN NULL ELSE corr(solar, area_m2) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'area_m2' AS var1, 'wind' AS var2, round_even(CASE WHEN isnan(corr(wind, area_m2)) THEN NULL ELSE corr(wind, area_m2) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'area_m2' AS var1, 'area_m2' AS var2, round_even(CASE WHEN isnan(corr(area_m2, area_m2)) THEN NULL ELSE corr(area_m2, area_m2) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'area_m2' AS var1, 'occupants' AS var2, round_even(CASE WHEN isnan(corr(occupants, area_m2)) THEN NULL ELSE corr(occupants, area_m2) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'area_m2' AS var1, 'year_built' AS var2, round_even(CASE WHEN isnan(corr(year_built, area_m2)) THEN NULL ELSE corr(year_built, area_m2) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'occupants' AS var1, 'electricite' AS var2, round_even(CASE WHEN isnan(corr(electricite, occupants)) THEN NULL ELSE corr(electricite, occupants) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'occupants' AS var1, 'gaz' AS var2, round_even(CASE WHEN isnan(corr(gaz, occupants)) THEN NULL ELSE corr(gaz, occupants) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'occupants' AS var1, 'eau' AS var2, round_even(CASE WHEN isnan(corr(eau, occupants)) THEN NULL ELSE corr(eau, occupants) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'occupants' AS var1, 'temperature' AS var2, round_even(CASE WHEN isnan(corr(temperature, occupants)) THEN NULL ELSE corr(temperature, occupants) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'occupants' AS var1, 'humidity' AS var2, round_even(CASE WHEN isnan(corr(humidity, occupants)) THEN NULL ELSE corr(humidity, occupants) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'occupants' AS var1, 'solar' AS var2, round_even(CASE WHEN isnan(corr(solar, occupants)) THEN NULL ELSE corr(solar, occupants) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'occupants' AS var1, 'wind' AS var2, round_even(CASE WHEN isnan(corr(wind, occupants)) THEN NULL ELSE corr(wind, occupants) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'occupants' AS var1, 'area_m2' AS var2, round_even(CASE WHEN isnan(corr(area_m2, occupants)) THEN NULL ELSE corr(area_m2, occupants) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'occupants' AS var1, 'occupants' AS var2, round_even(CASE WHEN isnan(corr(occupants, occupants)) THEN NULL ELSE corr(occupants, occupants) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'occupants' AS var1, 'year_built' AS var2, round_even(CASE WHEN isnan(corr(year_built, occupants)) THEN NULL ELSE corr(year_built, occupants) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'year_built' AS var1, 'electricite' AS var2, round_even(CASE WHEN isnan(corr(electricite, year_built)) THEN NULL ELSE corr(electricite, year_built) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'year_built' AS var1, 'gaz' AS var2, round_even(CASE WHEN isnan(corr(gaz, year_built)) THEN NULL ELSE corr(gaz, year_built) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'year_built' AS var1, 'eau' AS var2, round_even(CASE WHEN isnan(corr(eau, year_built)) THEN NULL ELSE corr(eau, year_built) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'year_built' AS var1, 'temperature' AS var2, round_even(CASE WHEN isnan(corr(temperature, year_built)) THEN NULL ELSE corr(temperature, year_built) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'year_built' AS var1, 'humidity' AS var2, round_even(CASE WHEN isnan(corr(humidity, year_built)) THEN NULL ELSE corr(humidity, year_built) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'year_built' AS var1, 'solar' AS var2, round_even(CASE WHEN isnan(corr(solar, year_built)) THEN NULL ELSE corr(solar, year_built) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'year_built' AS var1, 'wind' AS var2, round_even(CASE WHEN isnan(corr(wind, year_built)) THEN NULL ELSE corr(wind, year_built) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'year_built' AS var1, 'area_m2' AS var2, round_even(CASE WHEN isnan(corr(area_m2, year_built)) THEN NULL ELSE corr(area_m2, year_built) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'year_built' AS var1, 'occupants' AS var2, round_even(CASE WHEN isnan(corr(occupants, year_built)) THEN NULL ELSE corr(occupants, year_built) END, 2) AS correlation FROM ft
UNION ALL
SELECT 'year_built' AS var1, 'year_built' AS var2, round_even(CASE WHEN isnan(corr(year_built, year_built)) THEN NULL ELSE corr(year_built, year_built) END, 2) AS correlation FROM ft)
SELECT var1, var2, correlation, CAST(row_number() OVER (ORDER BY correlation DESC, var1, var2) AS INTEGER) AS rank
FROM m WHERE var1 <> var2 AND correlation IS NOT NULL AND abs(correlation) >= 0.5
