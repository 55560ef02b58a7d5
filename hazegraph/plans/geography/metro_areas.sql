WITH RECURSIVE cities AS (
    SELECT *, row_number() OVER (ORDER BY population DESC NULLS LAST, city_id) AS node
    FROM located_cities
), links AS (
    SELECT a.node AS a, b.node AS b FROM cities a JOIN cities b
      ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
    WHERE 12742 * asin(least(1, list_distance(a.point, b.point) / 2)) <= 5
), reached(origin, node) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) = a
    UNION SELECT origin, b FROM reached JOIN links ON a = node
)
SELECT c.city_id, c.city, head.city_id AS metro_id, head.city AS metro_name,
       count(*) OVER (PARTITION BY area) AS n_cities,
       sum(coalesce(c.population, 0)) OVER (PARTITION BY area) AS metro_population
FROM cities c
JOIN (SELECT node, min(origin) AS area FROM reached GROUP BY node) USING (node)
JOIN cities head ON head.node = area
