WITH windows AS (
    SELECT country, location, hour_start + to_hours(ahead) AS last_hour, avg(mean) AS level
    FROM (SELECT country, location, hour_start, avg(value) AS mean FROM readings
          WHERE parameter = 'o3' AND unit = 'ug/m3' GROUP BY ALL),
         range(8) AS t(ahead)
    GROUP BY ALL HAVING count(*) >= 6
)
SELECT country, location, last_hour::DATE AS day, count(*)::INT AS n_windows,
       max(level) AS peak_8h, round(max(level), 6) > 100 AS exceeds
FROM windows
GROUP BY ALL
