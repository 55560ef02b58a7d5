WITH accepted AS (
    SELECT country, location, measured_at, value FROM topic_measurements
    WHERE parameter = 'pm25' AND unit = 'ug/m3' AND country IS NOT NULL AND location IS NOT NULL
      AND isfinite(value) AND value >= 0 AND measured_at <= sent_at
    QUALIFY (measured_at > max(measured_at) OVER (
        PARTITION BY country, location ORDER BY msg_offset, position
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT FALSE
), closing AS (
    SELECT *, min(measured_at) FILTER (value < 25) OVER (
                  PARTITION BY country, location ORDER BY measured_at DESC) AS closed_at
    FROM accepted
), opening AS (
    SELECT *, min(measured_at) FILTER (value > 35) OVER (
                  PARTITION BY country, location, closed_at) AS opened_at
    FROM closing
)
SELECT country, location, opened_at, closed_at, count(*) AS n_readings, max(value) AS peak_pm25
FROM opening
WHERE measured_at >= opened_at AND value >= 25
GROUP BY ALL
