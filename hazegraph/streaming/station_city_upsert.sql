SELECT city, country, location FROM station_nodes
