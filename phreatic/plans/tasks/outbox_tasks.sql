-- Each task of the outbox as its last entry has it, with its state and the task that last listed it.
WITH listings AS (
    SELECT listed AS task_uuid, max(entry_id) AS listed_at, arg_max(successor, entry_id) AS successor
    FROM (SELECT entry_id, task_uuid AS successor, unnest(supersedes) AS listed FROM outbox_entries)
    GROUP BY listed
)
SELECT task_uuid, folder, after_task_uuid, successor, t.uuid IS NOT NULL AS was_sent,
       CASE WHEN status IN ('COMPLETED', 'UNFINISHED') THEN 'accepted'
            WHEN listed_at > entry_id THEN 'superseded' ELSE 'due' END AS state
FROM (SELECT DISTINCT ON (task_uuid) * FROM outbox_entries ORDER BY entry_id DESC)
LEFT JOIN listings USING (task_uuid)
LEFT JOIN upload_tasks t ON t.uuid = task_uuid
