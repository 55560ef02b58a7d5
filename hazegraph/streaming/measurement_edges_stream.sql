SELECT parameter, city, last_updated, country, location
FROM measurement_nodes JOIN station_nodes USING (city)
