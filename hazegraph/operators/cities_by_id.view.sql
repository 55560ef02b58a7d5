SELECT * FROM topic_cities WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC) = 1
