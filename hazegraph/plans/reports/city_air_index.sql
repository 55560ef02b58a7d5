WITH limits(parameter, priority, bounds) AS (
    VALUES ('pm25', 1, [10, 20, 25, 50, 75]), ('pm10', 2, [20, 40, 50, 100, 150]),
           ('no2', 3, [40, 90, 120, 230, 340]), ('o3', 4, [50, 100, 130, 240, 380]),
           ('so2', 5, [100, 200, 350, 500, 750])
), bands AS (
    SELECT *, 1 + len(list_filter(bounds, lambda bound: mean > bound)) AS level
    FROM (SELECT country, city, hour_start, parameter, round(avg(value), 6) AS mean
          FROM city_readings GROUP BY ALL)
    JOIN limits USING (parameter)
)
SELECT country, city, hour_start, max(level)::INT AS band,
       first(parameter ORDER BY level DESC, priority) AS dominant, count(*)::INT AS n_pollutants
FROM bands
GROUP BY ALL
