-- The list elements of the history that have a station, parameter, unit and valid time.
SELECT *
FROM history_measurements
WHERE country IS NOT NULL AND location IS NOT NULL AND parameter IS NOT NULL AND unit IS NOT NULL
  AND measured_at IS NOT NULL
