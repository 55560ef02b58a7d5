SELECT country, city, hour_start,
       avg(value) FILTER (parameter = 'pm25') AS pm25,
       avg(value) FILTER (parameter = 'pm10') AS pm10,
       avg(value) FILTER (parameter = 'no2') AS no2,
       avg(value) FILTER (parameter = 'o3') AS o3,
       avg(value) FILTER (parameter = 'so2') AS so2,
       avg(value) FILTER (parameter = 'co') AS co,
       count(DISTINCT location) AS n_stations
FROM city_readings
WHERE parameter IN ('pm25', 'pm10', 'no2', 'o3', 'so2', 'co')
GROUP BY ALL
