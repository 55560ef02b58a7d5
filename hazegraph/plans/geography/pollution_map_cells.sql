SELECT cell_minutes, floor(latitude / (cell_minutes / 60))::INT AS cell_row,
       floor(if(longitude = 180, -180, longitude) / (cell_minutes / 60))::INT AS cell_col, day,
       count(*) AS n_readings, count(DISTINCT (country, location)) AS n_stations,
       avg(value) AS mean_pm25, max(value) AS max_pm25
FROM pm25_readings, unnest([240, 60, 15]) AS t(cell_minutes)
WHERE on_globe
GROUP BY ALL
