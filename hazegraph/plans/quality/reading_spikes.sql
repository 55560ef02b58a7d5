SELECT country, location, parameter, unit, measured_at, value,
       median(value) OVER around AS baseline, (count(*) OVER around)::INT AS n_neighbours
FROM readings
WINDOW around AS (PARTITION BY country, location, parameter, unit ORDER BY measured_at
                  RANGE BETWEEN INTERVAL 6 HOUR PRECEDING AND INTERVAL 6 HOUR FOLLOWING
                  EXCLUDE CURRENT ROW)
QUALIFY n_neighbours >= 4 AND round(value / nullif(baseline, 0), 6) > 5
