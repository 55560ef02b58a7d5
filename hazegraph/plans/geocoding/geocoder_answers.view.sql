-- The recorded responses; doc is null unless the body is one JSON object.
SELECT *, doc ->> '$.address.city' AS address_city, doc ->> '$.address.town' AS address_town
FROM (SELECT *, CASE WHEN TRY(json_type(body)) = 'OBJECT' THEN body END AS doc
      FROM geocoder_responses)
