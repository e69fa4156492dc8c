-- The procedures of each series that have readable bounds.
WITH listed AS (
    SELECT series_id, CASE WHEN json_type(p) = 'ARRAY' THEN json_extract(p, '$[*]') ELSE [p] END AS items
    FROM (SELECT series_id, json_extract(TRY_CAST(extra_metadata AS JSON), '$.bro.procedure') AS p
          FROM level_series)
), items AS (
    SELECT series_id, generate_subscripts(items, 1) - 1 AS procedure_no, unnest(items) AS item FROM listed
), texts AS (
    SELECT series_id, procedure_no, coalesce(item ->> '$.eind', 'None') = 'None' AS open_ended,
           [CASE WHEN json_type(item, '$.' || k) = 'VARCHAR' THEN item ->> ('$.' || k) END
            FOR k IN ['start', 'eind', 'observationtype', 'processreference', 'evaluationprocedure',
                      'measurementinstrumenttype', 'airpressurecompensationtype']] AS t
    FROM items
)
SELECT series_id, procedure_no, t[1] AS valid_from,
       CASE WHEN open_ended THEN '5000-01-01T00:00:00Z' ELSE t[2] END AS valid_to, open_ended,
       t[3] AS observation_type, t[4] AS process_reference, t[5] AS evaluation_procedure,
       t[6] AS measurement_instrument_type, t[7] AS air_pressure_compensation_type
FROM texts
WHERE regexp_full_match(valid_from || valid_to, '(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ){2}')
  AND try_strptime(valid_from, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
  AND try_strptime(valid_to, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
