-- The accepted additions to dossiers that the ids sheet takes a location away from, with that location's readings.
-- uses: backfill_ids_by_code, typed_readings, unpack_delivered_pairs, procedure_intervals
WITH redirected AS (
    SELECT code AS location_code, previous_bro_id AS bro_id FROM backfill_ids_by_code b
    WHERE previous_bro_id <> '' AND b.bro_id <> '' AND previous_bro_id <> b.bro_id
), level_only AS (
    SELECT series_id, location_code, if(s.observation_type = 28, 'controlemeting', 'reguliereMeting') AS observation_type,
           count(*) OVER (PARTITION BY location_code, s.observation_type) = 1 AS sole
    FROM level_series s WHERE s.observation_type IN (28, 911)
), carried AS (
    SELECT DISTINCT p.uuid, reading_id, marked,
           sole AND EXISTS (FROM procedure_intervals i
                            WHERE i.series_id = r.series_id AND r.time BETWEEN valid_from AND valid_to) AS due
    FROM typed_readings r JOIN level_only USING (series_id) JOIN redirected USING (location_code)
    JOIN unpack_delivered_pairs p USING (bro_id, observation_type, instant)
    WHERE r.value IS NOT NULL AND r.level IS NOT DISTINCT FROM p.value
)
SELECT uuid AS source_uuid, bro_id, if(count(reading_id) = 0, 'kept', 'withdrawn') AS outcome,
       CASE outcome WHEN 'withdrawn' THEN 'delete' END AS request_type,
       CASE outcome WHEN 'withdrawn' THEN 'eigenCorrectie' END AS correction_reason,
       coalesce(list(reading_id ORDER BY reading_id) FILTER (reading_id IS NOT NULL), []) AS reading_ids,
       count(*) FILTER (marked) AS unmarked_count, count(*) FILTER (due) AS due_count
FROM upload_tasks LEFT JOIN carried USING (uuid)
WHERE registration_type = 'GLD_Addition' AND request_type = 'registration' AND status IN ('COMPLETED', 'UNFINISHED')
  AND bro_id IN (SELECT bro_id FROM redirected)
GROUP BY uuid, bro_id
