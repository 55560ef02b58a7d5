-- Each API response with its list of results; null if it failed or cannot be read.
SELECT poll_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, status_code,
       CASE WHEN status_code = 200 AND TRY(json_type(body, '$.results')) = 'ARRAY'
            THEN TRY(json_extract(body, '$.results[*]')) END AS results
FROM api_responses
