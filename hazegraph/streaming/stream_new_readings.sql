SELECT country, location, parameter, unit, measured_at, msg_offset, city, value
FROM topic_measurements
WHERE country IS NOT NULL AND location IS NOT NULL AND parameter IS NOT NULL AND unit IS NOT NULL
  AND measured_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country, location, parameter, unit, measured_at
                           ORDER BY msg_offset, position) = 1
