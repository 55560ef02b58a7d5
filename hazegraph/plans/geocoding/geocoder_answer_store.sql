WITH positions AS (
    SELECT latitude, longitude FROM coordinate_points
    UNION SELECT latitude, longitude FROM flat_history
), settling AS (
    SELECT latitude, longitude, turn, request_id,
           coalesce(nullif(address_city, ''), address_town, '---') AS city
    FROM (SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY request_id) AS turn
          FROM geocoder_answers)
    WHERE turn <= 3 AND status_code = 200 AND doc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY turn) = 1
)
SELECT latitude, longitude, coalesce(turn, 3)::INT AS n_requests, request_id, city
FROM positions LEFT JOIN settling USING (latitude, longitude)
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
