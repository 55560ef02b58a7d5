WITH closest AS (
    SELECT msg_offset, city AS nearest,
           12742 * asin(least(1, list_distance(
               point, [cos(a) * cos(b), cos(a) * sin(b), sin(a)]) / 2)) AS km
    FROM (SELECT msg_offset, country, radians(latitude) AS a, radians(longitude) AS b
          FROM topic_snapshots
          WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND coalesce(city, '') IN ('', 'N/A'))
    JOIN located_cities ON iso2 = country
    WHERE km <= 25
    QUALIFY row_number() OVER (PARTITION BY msg_offset ORDER BY round(km, 9), city_id) = 1
)
SELECT msg_offset, country, location, if(s.city NOT IN ('', 'N/A'), s.city, nearest) AS city,
       CASE WHEN s.city NOT IN ('', 'N/A') THEN 'feed' WHEN nearest IS NOT NULL THEN 'nearest'
            ELSE 'none' END AS city_source
FROM topic_snapshots s LEFT JOIN closest USING (msg_offset)
