WITH stations AS (
    SELECT *, radians(latitude) AS a, radians(longitude) AS b FROM flat_history
    WHERE country IS NOT NULL AND location IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, location ORDER BY snapshot_id DESC) = 1
), pairs AS (
    SELECT s.country, s.location, s.city, c.city_id,
           CASE WHEN on_globe THEN 12742 * asin(least(1, list_distance(
               point, [cos(a) * cos(b), cos(a) * sin(b), sin(a)]) / 2)) END AS km,
           CASE WHEN abs(longitude) <= 90 AND abs(latitude) <= 180
                THEN 12742 * asin(least(1, list_distance(
                    point, [cos(b) * cos(a), cos(b) * sin(a), sin(b)]) / 2)) END AS swapped_km,
           on_globe
    FROM stations s LEFT JOIN located_cities c ON c.city = s.city AND c.iso2 = s.country
)
SELECT country, location, city,
       first(city_id ORDER BY round(km, 9), city_id) FILTER (on_globe) AS city_id,
       min(km) FILTER (city_id IS NOT NULL) AS distance_km,
       CASE WHEN count(pairs.city_id) = 0 THEN 'no_city' WHEN min(km) <= 50 THEN 'ok'
            WHEN min(swapped_km) <= 50 THEN 'swapped' WHEN NOT on_globe THEN 'bad_coordinates'
            ELSE 'far' END AS verdict
FROM pairs
GROUP BY country, location, city, on_globe
