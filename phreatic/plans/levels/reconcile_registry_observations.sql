-- The observations on which the log and the registry disagree.
-- uses: parsed_tasks
WITH texts AS (
    SELECT *, [CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END
               FOR v IN [coalesce(doc -> 'observationId', doc -> 'observation_id'),
                         coalesce(doc -> 'beginPosition', doc -> 'begin_position'),
                         coalesce(doc -> 'endPosition', doc -> 'end_position')]] AS t
    FROM parsed_tasks
    WHERE registration_type = 'GLD_Addition' AND request_type = 'registration'
      AND status IN ('COMPLETED', 'UNFINISHED')
), logged AS (
    SELECT bro_id, t[1] AS observation_id, uuid AS task_uuid, t[2] AS log_begin, t[3] AS log_end
    FROM texts WHERE bro_id <> '' AND t[1] <> ''
    QUALIFY row_number() OVER (PARTITION BY bro_id, t[1] ORDER BY created_at DESC, uuid DESC) = 1
), registered AS (
    SELECT bro_id, o.observation_id, o.start_date::VARCHAR AS registry_begin,
           o.end_date::VARCHAR AS registry_end, n
    FROM (SELECT bro_id, unnest(observations) AS o, generate_subscripts(observations, 1) AS n FROM dossiers)
    WHERE bro_id <> '' AND o.observation_id <> ''
    QUALIFY row_number() OVER (PARTITION BY bro_id, o.observation_id ORDER BY n) = 1
)
SELECT bro_id, observation_id,
       CASE WHEN n IS NULL THEN 'not_in_registry' WHEN task_uuid IS NULL THEN 'not_in_log'
            WHEN log_begin IS DISTINCT FROM registry_begin OR log_end IS DISTINCT FROM registry_end
            THEN 'dates_differ' END AS finding,
       task_uuid, log_begin, log_end, registry_begin, registry_end
FROM logged FULL JOIN registered USING (bro_id, observation_id)
WHERE finding IS NOT NULL
