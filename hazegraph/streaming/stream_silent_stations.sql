WITH snapshots AS (
    SELECT country, location, snapshot_id, received_at, max(measured_at) AS newest
    FROM history_measurements
    WHERE country IS NOT NULL AND location IS NOT NULL AND measured_at IS NOT NULL
    GROUP BY ALL
), fresh AS (
    SELECT DISTINCT country, location, received_at FROM snapshots
    QUALIFY (newest > max(newest) OVER (
        PARTITION BY country, location ORDER BY snapshot_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT FALSE
)
SELECT country, location, received_at AS silent_from,
       lead(received_at) OVER (PARTITION BY country, location ORDER BY received_at) AS silent_until
FROM fresh
QUALIFY coalesce(silent_until, (SELECT max(received_at) FROM flat_history))
        > silent_from + INTERVAL 6 HOUR
