SELECT parameter, city, last_updated, value, unit FROM topic_measurements
WHERE parameter IS NOT NULL AND city IS NOT NULL AND last_updated IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY parameter, city, last_updated
                           ORDER BY msg_offset DESC, position DESC) = 1
