WITH delays AS (
    SELECT country, count(DISTINCT (snapshot_id, position)) AS n_copies,
           (epoch_us(min(received_at)) - epoch_us(measured_at)) / 1e6 AS delay
    FROM identified_measurements
    GROUP BY country, location, parameter, unit, measured_at
)
SELECT country, count(*) AS n_measurements, sum(n_copies)::BIGINT AS n_copies,
       count(*) FILTER (delay < 0) AS n_future, count(*) FILTER (delay > 86400) AS n_over_day,
       quantile_cont(delay, 0.5) AS median_seconds, quantile_cont(delay, 0.95) AS p95_seconds
FROM delays
GROUP BY country
