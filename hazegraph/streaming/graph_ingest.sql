SELECT c.city, c.iso2, c.population, m.parameter, m.last_updated, m.value, m.unit
FROM measurement_nodes m
JOIN station_nodes s ON s.city = m.city
JOIN city_nodes c ON c.city = s.city AND c.iso2 = s.country
