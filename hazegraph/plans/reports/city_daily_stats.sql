SELECT country, city, parameter, unit, day, count(*) AS n_readings,
       count(DISTINCT location) AS n_stations,
       min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value,
       quantile_cont(value, 0.5) AS median_value, quantile_cont(value, 0.95) AS p95_value
FROM readings
WHERE city IS NOT NULL
GROUP BY ALL
