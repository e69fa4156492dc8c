-- Each outbox folder with its tasks counted by state.
-- uses: outbox_tasks
SELECT e.folder, count(DISTINCT task_uuid) AS task_count,
       count(DISTINCT task_uuid) FILTER (state = 'accepted') AS accepted_count,
       count(DISTINCT task_uuid) FILTER (state = 'superseded') AS superseded_count,
       count(DISTINCT task_uuid) FILTER (state = 'due') AS due_count,
       max(queued_at) AS last_queued_at, due_count = 0 AS expired
FROM outbox_entries e JOIN outbox_tasks USING (task_uuid)
GROUP BY e.folder
