SELECT msg_offset, location, country, city, latitude, longitude,
       len(measurements)::INT AS n_measurements
FROM topic_snapshots
