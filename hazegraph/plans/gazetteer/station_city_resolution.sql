WITH stations AS (
    SELECT *, radians(latitude) AS a, radians(longitude) AS b FROM flat_history
    WHERE country IS NOT NULL AND location IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, location ORDER BY snapshot_id DESC) = 1
), links AS (
    SELECT s.country, location, c.city_id,
           CASE WHEN on_globe THEN 12742 * asin(least(1, list_distance(
               point, [cos(a) * cos(b), cos(a) * sin(b), sin(a)]) / 2)) END AS km,
           CASE WHEN c.city = s.city AND c.iso2 = s.country AND km <= 50 THEN 1
                WHEN c.city_id = m.city_id AND coalesce(km, 0) <= 50 THEN 2
                WHEN km <= 25 THEN 3 END AS choice
    FROM stations s LEFT JOIN matched_names m USING (country, city) JOIN located_cities c ON true
    WHERE choice IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY s.country, location
                               ORDER BY choice, round(km, 9), c.city_id) = 1
)
SELECT country, location, city, city_id,
       coalesce(['name', 'spelling', 'position'][choice], 'none') AS method
FROM stations LEFT JOIN links USING (country, location)
