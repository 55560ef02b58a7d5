WITH high AS (
    SELECT country, city, hour_start, avg(value) AS mean FROM pm25_readings
    WHERE city IS NOT NULL GROUP BY ALL HAVING round(mean, 6) > 35
), marked AS (
    SELECT *, lag(hour_start) OVER (PARTITION BY country, city ORDER BY hour_start)
              IS DISTINCT FROM hour_start - INTERVAL 1 HOUR AS opens
    FROM high
), dated AS (
    SELECT *, max(hour_start) FILTER (opens) OVER (PARTITION BY country, city ORDER BY hour_start)
              AS started_at
    FROM marked
)
SELECT country, city, started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
       count(*)::INT AS n_hours, avg(mean) AS mean_pm25, max(mean) AS peak_pm25
FROM dated
GROUP BY ALL
HAVING count(*) >= 6
