SELECT s.city, s.country,
       (SELECT count(*) FROM measurement_nodes m WHERE m.city = s.city) AS n_measurements,
       CASE WHEN c.city IS NULL THEN 'unknown_name'
            WHEN EXISTS (SELECT 1 FROM topic_cities t WHERE t.city = s.city AND t.iso2 = s.country)
                THEN 'shadowed'
            ELSE 'country_differs' END AS reason
FROM station_nodes s LEFT JOIN city_nodes c ON c.city = s.city
WHERE (c.iso2 = s.country) IS NOT TRUE
