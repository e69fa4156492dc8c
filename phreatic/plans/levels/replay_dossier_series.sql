-- What each dossier holds at each instant once the accepted requests are applied in order.
-- uses: parsed_tasks, unpack_delivered_pairs
WITH applied AS (
    SELECT uuid, created_at, request_type, coalesce(doc -> 'observationId', doc -> 'observation_id') AS named,
           [bro_id, if(json_type(named) = 'VARCHAR' AND (named ->> '$') <> '', 'id ' || (named ->> '$'), 'task ' || uuid)]
               AS observation
    FROM parsed_tasks
    WHERE registration_type = 'GLD_Addition' AND status IN ('COMPLETED', 'UNFINISHED') AND bro_id <> ''
      AND request_type IN ('registration', 'replace', 'insert', 'move', 'delete')
), standing AS (
    SELECT DISTINCT ON (observation) * FROM applied ORDER BY created_at DESC, uuid DESC
)
SELECT bro_id, observation_type, instant, last(value ORDER BY created_at, uuid, pair_no) AS value,
       last(uuid ORDER BY created_at, uuid) AS source_uuid, last(request_type ORDER BY created_at, uuid) AS request_type,
       count(DISTINCT uuid) AS observation_count
FROM standing JOIN unpack_delivered_pairs USING (uuid)
WHERE request_type <> 'delete' AND observation_type IS NOT NULL AND instant IS NOT NULL
GROUP BY bro_id, observation_type, instant
