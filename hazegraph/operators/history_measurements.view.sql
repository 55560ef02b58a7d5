-- Every list element of the history; measured_at is null unless the time is valid.
SELECT * EXCLUDE (element, place), (place - 1)::INT AS position,
       element.lastUpdated AS last_updated, element.parameter AS parameter,
       element.value AS value, element.unit AS unit,
       CASE WHEN regexp_full_match(element.lastUpdated,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))')
            THEN make_timestamp(epoch_us(TRY_CAST(element.lastUpdated AS TIMESTAMPTZ)))
       END AS measured_at
FROM (SELECT * EXCLUDE (measurements), unnest(measurements) AS element,
             generate_subscripts(measurements, 1) AS place
      FROM flat_history)
