SELECT city, country, population, latitude, longitude, iso2 FROM city_nodes
