SELECT city, parameter, unit, day, if(day < DATE '2024-03-04', 'summarised', 'kept') AS state,
       count(*) AS n_measurements, avg(usable) AS mean_value, max(usable) AS max_value,
       if(day < DATE '2024-03-04', 0, count(*)) AS n_edges
FROM (SELECT *, measured_at::DATE AS day, if(isfinite(value) AND value >= 0, value, NULL) AS usable
      FROM history_measurements
      WHERE parameter IS NOT NULL AND city IS NOT NULL AND last_updated IS NOT NULL
      QUALIFY row_number() OVER (
          PARTITION BY parameter, city, last_updated ORDER BY snapshot_id DESC, position DESC) = 1)
GROUP BY city, parameter, unit, day
