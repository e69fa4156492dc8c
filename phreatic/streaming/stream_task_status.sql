-- The latest status of each polled task.
SELECT task_uuid, latest AS status, latest IN ('PENDING', 'PROCESSING') AS is_open,
       latest IN ('COMPLETED', 'UNFINISHED') AS accepted, first_id AS bro_id, first_seen, last_seen
FROM (
    SELECT task_uuid, coalesce(arg_max(status, (observed_at, poll_id)), 'PENDING') AS latest,
           arg_min(bro_id, (observed_at, poll_id)) AS first_id,
           min(observed_at) AS first_seen, max(observed_at) AS last_seen
    FROM task_polls GROUP BY task_uuid
)
