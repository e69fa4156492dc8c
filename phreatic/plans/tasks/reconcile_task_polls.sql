-- The tasks whose last polled status is open, missing or other than the logged one.
-- uses: stream_task_status
SELECT coalesce(uuid, task_uuid) AS uuid, registration_type,
       CASE WHEN t.uuid IS NULL THEN 'not_in_log' WHEN task_uuid IS NULL THEN 'never_polled'
            WHEN is_open THEN if(t.status IN ('PENDING', 'PROCESSING'), 'still_open', 'outcome_missed')
            WHEN t.status <> p.status THEN 'outcome_changed' END AS finding,
       t.status, p.status AS polled_status, last_seen
FROM upload_tasks t FULL JOIN stream_task_status p ON t.uuid = task_uuid
WHERE finding IS NOT NULL
