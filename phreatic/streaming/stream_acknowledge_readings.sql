-- The unmarked readings carried by a registration that some poll showed accepted.
-- uses: carried_readings
SELECT DISTINCT reading_id, series_id, time, 'V' AS validation_code
FROM carried_readings JOIN upload_tasks USING (uuid)
WHERE request_type = 'registration'
  AND uuid IN (SELECT task_uuid FROM task_polls WHERE status IN ('COMPLETED', 'UNFINISHED'))
