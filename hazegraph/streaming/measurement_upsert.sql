SELECT parameter, city, last_updated, value, unit FROM measurement_nodes
