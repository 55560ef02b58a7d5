WITH uses AS (
    SELECT latitude, longitude, count(*) AS n_uses
    FROM (SELECT point_id, latitude, longitude FROM coordinate_points
          UNION ALL SELECT DISTINCT snapshot_id, latitude, longitude FROM flat_history)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY n_uses DESC, latitude, longitude) AS priority,
       latitude, longitude, n_uses, count(request_id) AS n_attempts,
       make_timestamp(epoch_us(max(requested_at))) AS last_attempt_at
FROM uses LEFT JOIN geocoder_answers USING (latitude, longitude)
GROUP BY latitude, longitude, n_uses
HAVING count(*) FILTER (status_code = 200 AND doc IS NOT NULL) = 0
