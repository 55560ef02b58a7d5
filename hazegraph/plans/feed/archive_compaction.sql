SELECT received_at::DATE AS day, country, location, city, count(*) AS n_records
FROM flat_history
GROUP BY ALL
