SELECT city, country, population, latitude, longitude, iso2 FROM topic_cities WHERE city IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city ORDER BY msg_offset DESC) = 1
