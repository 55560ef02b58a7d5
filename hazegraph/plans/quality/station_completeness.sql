WITH period AS (
    SELECT unnest(generate_series(date_trunc('hour', min(received_at)), max(received_at),
                                  INTERVAL 1 HOUR)) AS hour_start
    FROM flat_history
), grid AS (
    SELECT country, location, parameter, covered,
           count(covered) OVER (PARTITION BY country, location, parameter ORDER BY hour_start)
               AS stretch
    FROM (SELECT DISTINCT country, location, parameter FROM history_measurements
          WHERE country IS NOT NULL AND location IS NOT NULL AND parameter IS NOT NULL)
    JOIN period ON true
    LEFT JOIN (SELECT DISTINCT country, location, parameter, hour_start, true AS covered
               FROM readings) USING (country, location, parameter, hour_start)
)
SELECT country, location, parameter, sum(n_covered)::BIGINT AS n_hours,
       sum(n_covered) / sum(n) AS completeness, max(n - n_covered) AS longest_gap_hours
FROM (SELECT country, location, parameter, stretch, count(*) AS n, count(covered) AS n_covered
      FROM grid GROUP BY ALL)
GROUP BY ALL
