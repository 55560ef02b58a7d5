WITH taken AS (
    SELECT country, location, replace(lower(parameter), '.', '') AS pollutant, measured_at,
           city, unit, value,
           CASE pollutant WHEN 'no2' THEN 1.88 WHEN 'o3' THEN 1.96
                          WHEN 'so2' THEN 2.62 WHEN 'co' THEN 1.145 END AS per_ppb,
           CASE unit WHEN 'ug/m3' THEN 1 WHEN 'µg/m³' THEN 1
                     WHEN 'ppb' THEN per_ppb WHEN 'ppm' THEN 1000 * per_ppb END AS factor
    FROM history_measurements
    WHERE country IS NOT NULL AND location IS NOT NULL AND parameter IS NOT NULL
      AND measured_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, location, pollutant, measured_at
                               ORDER BY snapshot_id DESC, position DESC) = 1
)
SELECT country, location, pollutant AS parameter, measured_at, city, unit AS source_unit,
       value * factor AS value_ugm3
FROM taken
WHERE factor IS NOT NULL AND isfinite(value) AND value >= 0
