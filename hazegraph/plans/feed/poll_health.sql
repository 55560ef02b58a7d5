WITH slotted AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, fetched_at) AS slot_start FROM api_results
), stations AS (
    SELECT DISTINCT slot_start, doc ->> '$.country' AS country, doc ->> '$.location' AS location
    FROM (SELECT slot_start, unnest(results) AS doc FROM slotted)
)
SELECT slot_start, count(*) AS n_requests,
       count(*) FILTER (status_code IS DISTINCT FROM 200) AS n_failed,
       count(*) FILTER (status_code = 200 AND results IS NULL) AS n_unreadable,
       count(*) FILTER (len(results) = 0) AS n_empty,
       coalesce(sum(len(results)), 0)::BIGINT AS n_snapshots,
       (SELECT count(*) FROM stations s
        WHERE s.slot_start = slotted.slot_start AND country IS NOT NULL AND location IS NOT NULL)
           AS n_stations
FROM slotted
GROUP BY slot_start
