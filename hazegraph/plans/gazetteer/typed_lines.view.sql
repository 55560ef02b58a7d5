-- The gazetteer lines after the header. Every other stretch between quotes lies outside them.
SELECT line_no, line_text, len(f)::INT AS n_fields, f[1] AS name, f[6] AS iso2, f[11] AS id,
       TRY_CAST(f[3] AS FLOAT) AS latitude, TRY_CAST(f[4] AS FLOAT) AS longitude,
       TRY_CAST(f[10] AS INT)::DOUBLE AS population,
       CASE WHEN len(f) < 11 THEN 'too_few_fields'
            WHEN NOT regexp_full_match(f[3], number) THEN 'bad_latitude'
            WHEN NOT regexp_full_match(f[4], number) THEN 'bad_longitude'
            WHEN f[10] <> '' AND NOT (regexp_full_match(f[10], '[+-]?\d+')
                                      AND TRY_CAST(f[10] AS INT) IS NOT NULL)
                THEN 'bad_population' END AS reason
FROM (SELECT *, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' AS number,
             string_split(array_to_string(
                 list_transform(string_split(line_text, '"'),
                                lambda part, i: if(i % 2 = 1, replace(part, ';', chr(1)), part)),
                 ''), chr(1)) AS f
      FROM gazetteer_lines
      WHERE line_no > (SELECT min(line_no) FROM gazetteer_lines))
