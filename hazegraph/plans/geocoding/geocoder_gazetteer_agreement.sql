WITH places AS (
    SELECT request_id, radians(latitude) AS a, radians(longitude) AS b,
           coalesce(nullif(address_city, ''), nullif(address_town, '')) AS name
    FROM geocoder_answers
    WHERE status_code = 200 AND abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY request_id DESC) = 1
), closest AS (
    SELECT request_id, city, iso2,
           12742 * asin(least(1, list_distance(
               point, [cos(a) * cos(b), cos(a) * sin(b), sin(a)]) / 2)) AS km
    FROM places JOIN located_cities ON lat BETWEEN a - 0.004 AND a + 0.004
    WHERE km <= 25
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY round(km, 9), city_id) = 1
)
SELECT iso2, count(*) AS n_places, count(name) AS n_named, count(*) FILTER (name = city) AS n_agree
FROM places LEFT JOIN closest USING (request_id)
GROUP BY iso2
