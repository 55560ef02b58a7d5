SELECT country, city, parameter, unit, measured_at, value, location,
       ((SELECT epoch_us(max(sent_at)) FROM snapshot_messages) - epoch_us(measured_at)) // 60000000
           AS age_minutes,
       population
FROM topic_measurements LEFT JOIN cities_by_name USING (country, city)
WHERE country IS NOT NULL AND city IS NOT NULL AND parameter IS NOT NULL AND unit IS NOT NULL
  AND isfinite(value) AND value >= 0 AND measured_at <= sent_at
QUALIFY row_number() OVER (PARTITION BY country, city, parameter, unit
                           ORDER BY measured_at DESC, msg_offset DESC, position DESC) = 1
