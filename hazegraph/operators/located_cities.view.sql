-- `point` is the unit vector; two of them lie 12742 * asin(list_distance / 2) kilometres apart.
SELECT *, [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)] AS point
FROM (SELECT id AS city_id, city, iso2, population,
             radians(latitude::DOUBLE) AS lat, radians(longitude::DOUBLE) AS lon
      FROM cities_by_id
      WHERE city IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180)
