WITH hourly AS (
    SELECT country, location, hour_start, avg(value) AS mean FROM pm25_readings GROUP BY ALL
), spans AS (
    SELECT *, lead(mean) OVER series AS next_mean,
           date_diff('hour', hour_start, lead(hour_start) OVER series) AS span
    FROM hourly
    WINDOW series AS (PARTITION BY country, location ORDER BY hour_start)
)
SELECT country, location, hour_start, mean AS value, false AS filled FROM hourly
UNION ALL
SELECT country, location, hour_start + to_hours(step),
       (mean * (span - step) + next_mean * step) / span, true
FROM spans JOIN range(1, 7) AS t(step) ON step < span AND span <= 7
