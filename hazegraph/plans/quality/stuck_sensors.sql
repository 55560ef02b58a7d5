WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY country, location, parameter, unit ORDER BY measured_at)
           - row_number() OVER (PARTITION BY country, location, parameter, unit, value
                                ORDER BY measured_at) AS run
    FROM readings
)
SELECT country, location, parameter, unit, min(measured_at) AS first_at,
       max(measured_at) AS last_at, count(*) AS n_readings, value
FROM numbered
GROUP BY country, location, parameter, unit, value, run
HAVING count(*) >= 12
