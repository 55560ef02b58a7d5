SELECT *, [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)] AS point
FROM (SELECT country, location, radians(latitude) AS lat, radians(longitude) AS lon
      FROM flat_history
      WHERE country IS NOT NULL AND location IS NOT NULL AND on_globe
      QUALIFY row_number() OVER (PARTITION BY country, location ORDER BY snapshot_id DESC) = 1)
