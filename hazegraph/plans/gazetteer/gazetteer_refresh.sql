WITH kept AS (
    SELECT id, {name: city, iso2: iso2, population: population,
                latitude: latitude, longitude: longitude} AS was
    FROM cities_by_id WHERE id <> ''
), filed AS (
    SELECT id, {name: name, iso2: iso2, population: population,
                latitude: latitude, longitude: longitude} AS now
    FROM typed_lines WHERE reason IS NULL AND id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1
)
SELECT id,
       CASE WHEN kept.id IS NULL THEN 'insert' WHEN filed.id IS NULL THEN 'delete'
            WHEN was IS DISTINCT FROM now THEN 'update' ELSE 'keep' END AS action,
       unnest(coalesce(now, was)), was.population AS old_population
FROM kept FULL JOIN filed USING (id)
