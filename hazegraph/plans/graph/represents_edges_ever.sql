WITH events AS (
    SELECT city, sent_at, 0 AS side, msg_offset, [iso2] AS code FROM topic_cities
    UNION ALL
    SELECT city, sent_at, 1, msg_offset, [country] FROM topic_snapshots
), states AS (
    SELECT city, sent_at, row_number() OVER replay AS step,
           coalesce((last_value(if(side = 0, code, NULL) IGNORE NULLS) OVER replay)[1]
                    = (last_value(if(side = 1, code, NULL) IGNORE NULLS) OVER replay)[1],
                    false) AS matches
    FROM events
    WHERE city IS NOT NULL
    WINDOW replay AS (PARTITION BY city ORDER BY sent_at, side, msg_offset)
)
SELECT city, min(sent_at) FILTER (matches) AS linked_at, NOT arg_max(matches, step) AS stale
FROM states
GROUP BY city
HAVING bool_or(matches)
