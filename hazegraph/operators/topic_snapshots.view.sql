-- The snapshot topic, decoded.
SELECT msg_offset, make_timestamp(epoch_us(sent_at)) AS sent_at, payload,
       doc IS NOT NULL AS well_formed,
       doc ->> '$.city' AS city, doc ->> '$.country' AS country, doc ->> '$.location' AS location,
       TRY_CAST((doc -> '$.coordinates.latitude')::VARCHAR AS DOUBLE) AS latitude,
       TRY_CAST((doc -> '$.coordinates.longitude')::VARCHAR AS DOUBLE) AS longitude,
       CASE WHEN json_type(doc, '$.measurements') = 'ARRAY'
            THEN json_extract(doc, '$.measurements[*]') END AS measurements
FROM (SELECT *, CASE WHEN TRY(json_type(decode(payload))) = 'OBJECT'
                     THEN TRY(decode(payload)) END AS doc
      FROM snapshot_messages)
