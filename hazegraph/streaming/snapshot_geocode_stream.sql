WITH newest AS (
    SELECT * FROM geocoder_answers
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY request_id DESC) = 1
)
SELECT msg_offset, country, location, s.city AS feed_city,
       CASE WHEN content_type IS NULL THEN NULL
            WHEN NOT starts_with(trim(content_type), 'application/json') THEN '---'
            WHEN json_type(doc, '$.address') IS DISTINCT FROM 'OBJECT' THEN NULL
            WHEN json_exists(doc, '$.address.city') THEN address_city
            WHEN json_exists(doc, '$.address.town') THEN address_town
            ELSE '---' END AS city
FROM topic_snapshots s LEFT JOIN newest USING (latitude, longitude)
