WITH judged AS (
    SELECT *,
           max(measured_at) OVER (PARTITION BY country, location, parameter ORDER BY msg_offset
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest,
           min(msg_offset) OVER (PARTITION BY country, location, parameter, measured_at) AS first_at
    FROM topic_measurements
    WHERE country IS NOT NULL AND location IS NOT NULL AND parameter IS NOT NULL
      AND measured_at IS NOT NULL
)
SELECT msg_offset, position, country, location, parameter, measured_at,
       (epoch_us(newest) - epoch_us(measured_at)) // 1000000 AS behind_seconds,
       first_at < msg_offset AS seen_before
FROM judged
WHERE measured_at < newest - INTERVAL 2 HOUR
