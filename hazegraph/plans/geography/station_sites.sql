WITH RECURSIVE stations AS (
    SELECT *, row_number() OVER (ORDER BY country, location) AS node FROM located_stations
    WHERE lat <> 0 OR lon <> 0
), links AS (
    SELECT a.node AS a, b.node AS b FROM stations a JOIN stations b
      ON b.lat BETWEEN a.lat - 0.0001 AND a.lat + 0.0001
    WHERE 12742 * asin(least(1, list_distance(a.point, b.point) / 2)) <= 0.1
), reached(origin, node) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) = a
    UNION SELECT origin, b FROM reached JOIN links ON a = node
)
SELECT s.country, s.location, head.country AS site_country, head.location AS site_location,
       count(*) OVER (PARTITION BY site) AS site_size
FROM stations s
JOIN (SELECT node, min(origin) AS site FROM reached GROUP BY node) USING (node)
JOIN stations head ON head.node = site
