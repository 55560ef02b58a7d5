WITH copies AS (
    SELECT * FROM identified_measurements
    QUALIFY row_number() OVER (
        PARTITION BY country, location, parameter, unit, measured_at, snapshot_id
        ORDER BY position DESC) = 1
), marked AS (
    SELECT *,
           row_number() OVER polls > 1 AND value IS DISTINCT FROM lag(value) OVER polls AS changed
    FROM copies
    WINDOW polls AS (PARTITION BY country, location, parameter, unit, measured_at
                     ORDER BY snapshot_id)
)
SELECT country, location, parameter, unit, measured_at, count(*) AS n_copies,
       count(*) FILTER (changed) AS n_changes,
       first(value ORDER BY snapshot_id) AS first_value,
       last(value ORDER BY snapshot_id) AS last_value,
       arg_max(received_at, snapshot_id) FILTER (changed) AS changed_at,
       coalesce(last(value ORDER BY snapshot_id) < 0, true) AS withdrawn
FROM marked
GROUP BY ALL
HAVING bool_or(changed)
