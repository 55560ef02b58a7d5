WITH closest AS (
    SELECT point_id, city, city_id,
           12742 * asin(least(1, list_distance(
               point, [cos(a) * cos(b), cos(a) * sin(b), sin(a)]) / 2)) AS distance_km
    FROM (SELECT point_id, radians(latitude) AS a, radians(longitude) AS b FROM coordinate_points
          WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)
    JOIN located_cities ON lat BETWEEN a - 0.004 AND a + 0.004
    WHERE distance_km <= 25
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY round(distance_km, 9), city_id) = 1
)
SELECT point_id, latitude, longitude, coalesce(city, '---') AS city, city_id, distance_km
FROM coordinate_points LEFT JOIN closest USING (point_id)
