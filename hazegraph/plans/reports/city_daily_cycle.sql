SELECT country, city, parameter, isodow(local_time) >= 6 AS weekend,
       hour(local_time)::INT AS local_hour, count(*) AS n_readings, avg(value) AS mean_value
FROM (SELECT *, measured_at + to_hours(floor(longitude / 15 + 0.5)::BIGINT) AS local_time
      FROM city_readings WHERE on_globe)
GROUP BY ALL
