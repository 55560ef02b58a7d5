SELECT iso2 AS country, city, admin_name, population FROM topic_cities
QUALIFY row_number() OVER (PARTITION BY iso2, city ORDER BY msg_offset DESC) = 1
