SELECT * EXCLUDE (sent_at) FROM topic_cities
