-- DuckDB's edit distance counts bytes, so a single edit is found by cutting out code points.
WITH spellings AS (
    SELECT DISTINCT country, city, trim(lower(strip_accents(city)), ' ') AS a
    FROM station_snapshots WHERE country IS NOT NULL AND city IS NOT NULL
), entries AS (
    SELECT *, trim(lower(strip_accents(city)), ' ') AS b FROM cities_by_id
), candidates AS (
    SELECT s.country, s.city, e.id AS city_id, e.city AS matched_name, (a <> b)::INT AS edits
    FROM spellings s JOIN entries e ON e.iso2 = s.country
    WHERE a <> '' AND b <> '' AND list_bool_or(list_transform(
        range(greatest(length(a), length(b))),
        lambda i: left(a, i) || substr(a, i + 2) IN (b, left(b, i) || substr(b, i + 2))
                  OR left(b, i) || substr(b, i + 2) = a))
    QUALIFY row_number() OVER (PARTITION BY s.country, s.city
                               ORDER BY edits, population DESC NULLS LAST, e.id) = 1
)
SELECT country, city, city_id, matched_name, edits
FROM spellings LEFT JOIN candidates USING (country, city)
