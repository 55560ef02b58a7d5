WITH taken AS (
    SELECT city_id, city, mean, 12742 * asin(least(1, list_distance(c.point, s.point) / 2)) AS km
    FROM located_cities c
    JOIN located_stations s ON s.lat BETWEEN c.lat - 0.008 AND c.lat + 0.008
    JOIN (SELECT country, location, avg(value) AS mean FROM pm25_readings GROUP BY ALL)
        USING (country, location)
    WHERE km <= 50
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY round(km, 9), country, location) <= 5
)
SELECT city_id, city, count(*)::INT AS n_stations, min(km) AS nearest_km,
       sum(mean / greatest(km, 1) ^ 2) / sum(1 / greatest(km, 1) ^ 2) AS pm25_estimate
FROM taken
GROUP BY ALL
