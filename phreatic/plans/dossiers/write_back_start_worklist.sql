-- Each start row with its latest task and the dossier id that the task was told in time.
-- uses: parsed_worklists, start_tasks, task_outcomes
SELECT row_no, w.object_id_accountable_party, gmw_bro_id, tube_number, t.uuid AS task_uuid,
       o.bro_id AS assigned_bro_id
FROM parsed_worklists w
LEFT JOIN start_tasks t ON t.object_id_accountable_party = if(items IS NULL, NULL, w.object_id_accountable_party)
LEFT JOIN task_outcomes o ON o.task_uuid = t.uuid
WHERE sheet = 'start'
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY created_at DESC, uuid DESC) = 1
