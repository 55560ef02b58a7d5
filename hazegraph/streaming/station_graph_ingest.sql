WITH m AS (
    SELECT * FROM topic_measurements WHERE parameter IS NOT NULL AND last_updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, location, parameter, last_updated
                               ORDER BY msg_offset DESC, position DESC) = 1
), s AS (
    SELECT * FROM topic_snapshots
    QUALIFY row_number() OVER (PARTITION BY country, location ORDER BY msg_offset DESC) = 1
)
SELECT m.country, m.location, m.parameter, m.last_updated, m.value, m.unit, s.city,
       c.city IS NOT NULL AS linked, c.population
FROM m
JOIN s ON s.country = m.country AND s.location = m.location
LEFT JOIN cities_by_name c ON c.city = s.city AND c.country = s.country
