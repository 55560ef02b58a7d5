WITH RECURSIVE polluted AS (
    SELECT *, row_number() OVER (ORDER BY day, cell_row, cell_col) AS node
    FROM (SELECT day, floor(2 * latitude)::INT AS cell_row,
                 floor(2 * if(longitude = 180, -180, longitude))::INT AS cell_col,
                 avg(value) AS mean
          FROM pm25_readings WHERE on_globe GROUP BY ALL HAVING round(mean, 6) > 25)
), links AS (
    SELECT a.node AS a, b.node AS b FROM polluted a JOIN polluted b
      ON abs(a.day - b.day) <= 1 AND abs(a.cell_row - b.cell_row) <= 1
         AND abs(a.cell_col - b.cell_col) IN (0, 1, 719)
), reached(origin, node) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) = a
    UNION SELECT origin, b FROM reached JOIN links ON a = node
)
SELECT min(day) AS first_day, arg_min(cell_row, node) AS cell_row,
       arg_min(cell_col, node) AS cell_col, max(day) AS last_day, count(*) AS n_cell_days,
       count(DISTINCT (polluted.cell_row, polluted.cell_col)) AS n_cells, max(mean) AS peak_mean
FROM polluted JOIN (SELECT node, min(origin) AS event FROM reached GROUP BY node) USING (node)
GROUP BY event
