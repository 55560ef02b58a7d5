WITH last_copies AS (
    SELECT * FROM topic_measurements
    WHERE country IS NOT NULL AND location IS NOT NULL AND parameter IS NOT NULL
      AND unit IS NOT NULL AND measured_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, location, parameter, unit, measured_at
                               ORDER BY msg_offset DESC, position DESC) = 1
)
SELECT country, city, parameter, unit, date_trunc('hour', measured_at) AS hour_start,
       count(*) AS n_readings, avg(value) AS mean_value, max(value) AS max_value
FROM last_copies
WHERE isfinite(value) AND value >= 0 AND city IS NOT NULL
GROUP BY ALL
