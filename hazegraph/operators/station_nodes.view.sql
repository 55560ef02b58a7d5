SELECT city, country, location FROM topic_snapshots WHERE city IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city ORDER BY msg_offset DESC) = 1
