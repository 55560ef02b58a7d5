SELECT country, location, city FROM topic_snapshots
