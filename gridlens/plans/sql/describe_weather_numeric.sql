SELECT 'temperature' AS measure, count(temperature) AS count, avg(temperature) AS mean, stddev_samp(temperature) AS std, min(temperature) AS min, quantile_cont(temperature, 0.25) AS q25, quantile_cont(temperature, 0.5) AS median, quantile_cont(temperature, 0.75) AS q75, max(temperature) AS max FROM weather
UNION ALL
SELECT 'humidity' AS measure, count(humidity) AS count, avg(humidity) AS mean, stddev_samp(humidity) AS std, min(humidity) AS min, quantile_cont(humidity, 0.25) AS q25, quantile_cont(humidity, 0.5) AS median, quantile_cont(humidity, 0.75) AS q75, max(humidity) AS max FROM weather
UNION ALL
SELECT 'solar' AS measure, count(solar) AS count, avg(solar) AS mean, stddev_samp(solar) AS std, min(solar) AS min, quantile_cont(solar, 0.25) AS q25, quantile_cont(solar, 0.5) AS median, quantile_cont(solar, 0.75) AS q75, max(solar) AS max FROM weather
UNION ALL
SELECT 'wind' AS measure, count(wind) AS count, avg(wind) AS mean, stddev_samp(wind) AS std, min(wind) AS min, quantile_cont(wind, 0.25) AS q25, quantile_cont(wind, 0.5) AS median, quantile_cont(wind, 0.75) AS q75, max(wind) AS max FROM weather
UNION ALL
SELECT 'rain' AS measure, count(rain) AS count, avg(rain) AS mean, stddev_samp(rain) AS std, min(rain) AS min, quantile_cont(rain, 0.25) AS q25, quantile_cont(rain, 0.5) AS median, quantile_cont(rain, 0.75) AS q75, max(rain) AS max FROM weather
