-- The last copy of each measurement, if its value is usable.
SELECT *, date_trunc('hour', measured_at) AS hour_start, measured_at::DATE AS day
FROM (SELECT * FROM identified_measurements
      QUALIFY row_number() OVER (PARTITION BY country, location, parameter, unit, measured_at
                                 ORDER BY snapshot_id DESC, position DESC) = 1)
WHERE isfinite(value) AND value >= 0
