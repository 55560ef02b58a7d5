SELECT level, parameter, if(depth >= 1, r.country, NULL) AS country,
       if(depth >= 2, admin_name, NULL) AS region, if(depth >= 3, r.city, NULL) AS city,
       count(*) AS n_readings, count(DISTINCT (r.country, location)) AS n_stations,
       avg(value) AS mean_value, max(value) AS max_value
FROM city_readings r JOIN cities_by_name USING (country, city),
     (VALUES ('world', 0), ('country', 1), ('region', 2), ('city', 3)) AS levels(level, depth)
GROUP BY 1, 2, 3, 4, 5
