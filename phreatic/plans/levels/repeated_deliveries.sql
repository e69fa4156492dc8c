-- The accepted additions with instants that an earlier one delivered.
-- uses: unpack_delivered_pairs
WITH sent AS (
    SELECT DISTINCT uuid, p.bro_id, observation_type, instant, created_at
    FROM unpack_delivered_pairs p JOIN upload_tasks USING (uuid)
    WHERE accepted AND p.bro_id <> '' AND observation_type IS NOT NULL AND instant IS NOT NULL
), compared AS (
    SELECT *, first(uuid) OVER w AS earliest, first(created_at) OVER w AS earliest_at
    FROM sent WINDOW w AS (PARTITION BY bro_id, observation_type, instant ORDER BY created_at, uuid)
)
SELECT uuid, bro_id, count(*) AS instant_count, count(*) FILTER (earliest <> uuid) AS repeated_count,
       instant_count = repeated_count AS redundant,
       first(earliest ORDER BY earliest_at, earliest) FILTER (earliest <> uuid) AS first_uuid
FROM compared GROUP BY uuid, bro_id HAVING repeated_count > 0
