WITH pairs AS (
    SELECT city_id, country, location,
           12742 * asin(least(1, list_distance(c.point, s.point) / 2)) AS km
    FROM located_cities c JOIN located_stations s ON true
), summary AS (
    SELECT city_id, count(*) FILTER (km <= 25) AS n, min(km) AS nearest_km,
           min({km: round(km, 9), country: country, location: location}) AS station
    FROM pairs GROUP BY city_id
)
SELECT city_id, city, population, coalesce(n, 0) AS n_within_25km,
       station.country AS station_country, station.location AS station_location, nearest_km
FROM located_cities LEFT JOIN summary USING (city_id)
