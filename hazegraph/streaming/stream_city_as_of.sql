SELECT s.msg_offset, s.country, s.city, c.msg_offset AS city_offset, c.id AS city_id, c.population
FROM topic_snapshots s
LEFT JOIN topic_cities c ON c.city = s.city AND c.iso2 = s.country AND c.sent_at <= s.sent_at
QUALIFY row_number() OVER (PARTITION BY s.msg_offset ORDER BY c.sent_at DESC, c.msg_offset DESC) = 1
