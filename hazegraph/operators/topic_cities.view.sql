-- The city topic, decoded.
SELECT msg_offset, make_timestamp(epoch_us(sent_at)) AS sent_at, doc ->> '$.name' AS city,
       coalesce(doc ->> '$.asciiName', doc ->> '$.city_ascii') AS ascii_name,
       TRY_CAST((doc -> '$.latitude')::VARCHAR AS FLOAT) AS latitude,
       TRY_CAST((doc -> '$.longitude')::VARCHAR AS FLOAT) AS longitude,
       doc ->> '$.country' AS country, doc ->> '$.iso2' AS iso2, doc ->> '$.iso3' AS iso3,
       coalesce(doc ->> '$.adminName', doc ->> '$.admin_name') AS admin_name,
       doc ->> '$.capital' AS capital,
       TRY_CAST((doc -> '$.population')::VARCHAR AS DOUBLE) AS population, doc ->> '$.id' AS id
FROM (SELECT *, CASE WHEN TRY(json_type(decode(payload))) = 'OBJECT'
                     THEN TRY(decode(payload)) END AS doc
      FROM city_messages)
