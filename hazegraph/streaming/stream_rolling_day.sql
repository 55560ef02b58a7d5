WITH counted AS (
    SELECT * FROM identified_measurements
    WHERE parameter = 'pm25' AND unit = 'ug/m3' AND city IS NOT NULL
      AND isfinite(value) AND value >= 0
      AND measured_at BETWEEN received_at - INTERVAL 24 HOUR AND received_at
    QUALIFY row_number() OVER (PARTITION BY country, location, measured_at
                               ORDER BY snapshot_id, position) = 1
)
SELECT country, city, time_bucket(INTERVAL 6 HOUR, measured_at) - to_hours(back) AS window_start,
       count(*) AS n_readings, avg(value) AS mean_pm25, max(value) AS max_pm25
FROM counted, unnest([0, 6, 12, 18]) AS t(back)
GROUP BY ALL
