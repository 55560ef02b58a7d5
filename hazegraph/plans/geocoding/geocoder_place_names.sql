SELECT request_id, latitude, longitude,
       CASE taken_from WHEN 'city' THEN address_city WHEN 'town' THEN address_town
                       ELSE '---' END AS place,
       taken_from
FROM (SELECT *, CASE WHEN status_code = 200 AND address_city <> '' THEN 'city'
                     WHEN status_code = 200 AND address_town IS NOT NULL THEN 'town'
                     ELSE 'none' END AS taken_from
      FROM geocoder_answers)
