WITH writes AS (
    SELECT 'AQCityInfo' AS label, city, NULL AS parameter, NULL AS last_updated,
           [country, location] AS owner
    FROM topic_snapshots
    UNION ALL
    SELECT 'Measurement', city, parameter, last_updated, [country, location]
    FROM topic_measurements WHERE parameter IS NOT NULL AND last_updated IS NOT NULL
    UNION ALL
    SELECT 'City', city, NULL, NULL, [id] FROM topic_cities
)
SELECT label, city, parameter, last_updated, count(DISTINCT owner) AS n_owners, count(*) AS n_writes
FROM writes
WHERE city IS NOT NULL AND list_count(owner) = len(owner)
GROUP BY ALL
HAVING n_owners > 1
