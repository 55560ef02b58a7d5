SELECT * FROM (
    SELECT msg_offset, coalesce(octet_length(payload), 0)::INT AS n_bytes,
           CASE WHEN n_bytes = 0 THEN 'empty_payload'
                WHEN NOT well_formed THEN 'malformed'
                WHEN country IS NULL OR location IS NULL THEN 'no_station'
                WHEN city IS NULL THEN 'no_city'
                WHEN (abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE
                    THEN 'bad_coordinates'
                WHEN coalesce(len(measurements), 0) = 0 THEN 'no_measurements'
                WHEN msg_offset IN (
                    SELECT msg_offset FROM topic_measurements
                    WHERE parameter IS NULL OR unit IS NULL OR measured_at IS NULL
                       OR value IS NULL OR value < 0 OR NOT isfinite(value)
                ) THEN 'bad_measurement' END AS reason
    FROM topic_snapshots)
WHERE reason IS NOT NULL
