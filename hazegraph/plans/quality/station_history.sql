WITH marked AS (
    SELECT *, lag({city: city, latitude: latitude, longitude: longitude, known: true})
                  OVER (PARTITION BY country, location ORDER BY snapshot_id)
              IS DISTINCT FROM {city: city, latitude: latitude, longitude: longitude, known: true}
              AS opens
    FROM (SELECT DISTINCT * EXCLUDE (measurements) FROM flat_history)
    WHERE country IS NOT NULL AND location IS NOT NULL
), versions AS (
    SELECT country, location, version, city, latitude, longitude,
           arg_min(received_at, snapshot_id) AS valid_from, count(*) AS n_snapshots
    FROM (SELECT *, (count(*) FILTER (opens)
                     OVER (PARTITION BY country, location ORDER BY snapshot_id))::INT AS version
          FROM marked)
    GROUP BY ALL
)
SELECT * EXCLUDE (n_snapshots),
       lead(valid_from) OVER (PARTITION BY country, location ORDER BY version) AS valid_to,
       n_snapshots
FROM versions
