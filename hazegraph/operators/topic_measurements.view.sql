-- Every list element of the snapshot topic; measured_at is null unless the time is valid.
SELECT *,
       CASE WHEN regexp_full_match(last_updated,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))')
            THEN make_timestamp(epoch_us(TRY_CAST(last_updated AS TIMESTAMPTZ))) END AS measured_at
FROM (SELECT msg_offset, sent_at, city, country, location, (place - 1)::INT AS position,
             element ->> '$.lastUpdated' AS last_updated, element ->> '$.parameter' AS parameter,
             TRY_CAST((element -> '$.value')::VARCHAR AS DOUBLE) AS value,
             element ->> '$.unit' AS unit
      FROM (SELECT *, unnest(measurements) AS element, generate_subscripts(measurements, 1) AS place
            FROM topic_snapshots))
