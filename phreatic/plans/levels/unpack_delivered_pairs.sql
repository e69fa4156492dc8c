-- One row per pair in the logged additions.
-- uses: parsed_tasks
WITH documents AS (
    SELECT *, json_extract(coalesce(doc -> 'timeValuePairs', doc -> 'time_value_pairs'), '$[*]') AS pairs,
           coalesce(doc -> 'observationType', doc -> 'observation_type') AS kind
    FROM parsed_tasks WHERE registration_type = 'GLD_Addition'
), pairs AS (
    SELECT uuid, bro_id, request_type, status, kind,
           generate_subscripts(pairs, 1) - 1 AS pair_no, unnest(pairs) AS pair
    FROM documents
)
SELECT uuid, pair_no, bro_id,
       coalesce(request_type = 'registration' AND status IN ('COMPLETED', 'UNFINISHED'), false) AS accepted,
       CASE WHEN json_type(kind) = 'VARCHAR' THEN kind ->> '$' END AS observation_type,
       CASE WHEN regexp_full_match(pair ->> 'time', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d:\d\d')
            THEN timezone('UTC', try_strptime(pair ->> 'time', '%Y-%m-%dT%H:%M:%S%z')) END AS instant,
       CASE WHEN json_type(pair, 'value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR regexp_full_match(pair ->> 'value', '-?\d+(\.\d+)?')
            THEN CAST(pair ->> 'value' AS DOUBLE) END AS value
FROM pairs
