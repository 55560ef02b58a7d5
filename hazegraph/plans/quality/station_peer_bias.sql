WITH hourly AS (
    SELECT country, city, location, hour_start, avg(value) AS mean FROM pm25_readings
    WHERE city IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, avg(mean) OVER peers AS peer_level FROM hourly
    WINDOW peers AS (PARTITION BY country, city, hour_start ORDER BY location
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
    QUALIFY count(*) OVER peers >= 2
)
SELECT country, city, location, count(*) AS n_hours, avg(mean) AS own_mean,
       avg(peer_level) AS peer_mean, avg(mean) / nullif(avg(peer_level), 0) AS ratio
FROM compared
GROUP BY ALL
HAVING count(*) >= 24
