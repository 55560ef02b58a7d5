WITH stations AS (
    SELECT country, city, location, avg(value) AS mean FROM pm25_readings
    WHERE city IS NOT NULL GROUP BY ALL HAVING count(*) >= 24
)
SELECT country, city, count(*) AS n_stations, avg(mean) AS mean_pm25,
       rank() OVER (ORDER BY round(avg(mean), 6) DESC) AS world_rank,
       rank() OVER (PARTITION BY country ORDER BY round(avg(mean), 6) DESC) AS country_rank
FROM stations
GROUP BY country, city
