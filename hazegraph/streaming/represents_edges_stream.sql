SELECT s.city, s.location, c.iso2, c.country AS country_name, c.population
FROM station_nodes s
JOIN city_nodes c ON c.city = s.city AND c.iso2 = s.country
