SELECT msg_offset, position, city, last_updated, parameter, value, unit FROM topic_measurements
