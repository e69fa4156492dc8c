-- Each unsent task with where its path ends. Paths are walked back from their ends, so cycles are never reached.
-- uses: outbox_tasks
WITH RECURSIVE steps AS (
    SELECT *, state = 'due' AS unsent, if(unsent, after_task_uuid, successor) AS leads_to
    FROM outbox_tasks WHERE state = 'superseded' OR state = 'due' AND NOT was_sent
), paths AS (
    SELECT task_uuid, leads_to AS ends_at, unsent::BIGINT AS unsent_count
    FROM steps s WHERE NOT EXISTS (FROM steps n WHERE n.task_uuid = s.leads_to)
    UNION ALL
    SELECT s.task_uuid, ends_at, unsent_count + unsent::BIGINT FROM steps s JOIN paths p ON p.task_uuid = s.leads_to
)
SELECT task_uuid, folder, after_task_uuid,
       CASE WHEN unsent_count IS NULL THEN 'cycle'
            WHEN ends_at IS NULL OR status IN ('COMPLETED', 'UNFINISHED') THEN 'clear'
            WHEN status IN ('PENDING', 'PROCESSING') THEN 'waiting' ELSE 'blocked' END AS verdict,
       CASE WHEN verdict IN ('waiting', 'blocked') THEN ends_at END AS waits_for, unsent_count - 1 AS wave
FROM steps LEFT JOIN paths USING (task_uuid) LEFT JOIN upload_tasks ON uuid = ends_at
WHERE unsent
