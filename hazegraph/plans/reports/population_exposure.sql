SELECT country, day, count(*) AS n_cities, sum(c.population) AS population,
       sum(mean * c.population) / sum(c.population) AS weighted_pm25,
       coalesce(sum(c.population) FILTER (round(mean, 6) > 15), 0) AS population_above
FROM (SELECT country, city, day, avg(value) AS mean FROM pm25_readings GROUP BY ALL)
JOIN cities_by_name c USING (country, city)
WHERE c.population > 0
GROUP BY country, day
