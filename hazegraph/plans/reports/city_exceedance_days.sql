WITH station_days AS (
    SELECT country, city, location, parameter, day, avg(value) AS mean FROM city_readings
    GROUP BY ALL HAVING count(DISTINCT hour_start) >= 18
)
SELECT country, city, parameter, count(DISTINCT day) AS n_days,
       count(DISTINCT day) FILTER (round(mean, 6) > bound) AS n_exceeding, max(mean) AS worst_mean
FROM station_days
JOIN (VALUES ('pm25', 15), ('pm10', 45), ('no2', 25), ('so2', 40)) AS limits(parameter, bound)
    USING (parameter)
GROUP BY ALL
