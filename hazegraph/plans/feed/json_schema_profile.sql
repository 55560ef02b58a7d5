WITH RECURSIVE lines AS (
    SELECT row_number() OVER () AS line, file_name, line_text FROM dump_lines
    WHERE TRY(json_type(line_text)) = 'OBJECT'
), found(line, file_name, path, kind, doc) AS (
    SELECT line, file_name, child.key, child.type, child.value
    FROM lines, json_each(line_text) AS child
    UNION ALL
    SELECT line, file_name, parent.path || if(kind = 'ARRAY', '[]', '.' || child.key),
           child.type, child.value
    FROM (SELECT * FROM found WHERE kind IN ('ARRAY', 'OBJECT')) AS parent, json_each(doc) AS child
)
SELECT path,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS n_values, count(DISTINCT line) AS n_lines, count(DISTINCT file_name) AS n_files
FROM found
GROUP BY ALL
