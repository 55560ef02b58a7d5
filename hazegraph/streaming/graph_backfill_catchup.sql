WITH writes AS (
    SELECT parameter, city, last_updated, value, unit, 'history' AS source,
           snapshot_id AS arrival, position
    FROM history_measurements
    UNION ALL
    SELECT parameter, city, last_updated, value, unit, 'topic', msg_offset, position
    FROM topic_measurements
)
SELECT parameter, city, last_updated, value, unit,
       if(count(DISTINCT source) OVER node = 2, 'both', source) AS origin
FROM writes
WHERE parameter IS NOT NULL AND city IS NOT NULL AND last_updated IS NOT NULL
WINDOW node AS (PARTITION BY parameter, city, last_updated)
QUALIFY row_number() OVER (node ORDER BY source DESC, arrival DESC, position DESC) = 1
