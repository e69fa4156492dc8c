-- Per dossier, the additions that some poll showed completed.
-- uses: parsed_tasks
SELECT bro_id, count(*) AS task_count, sum(pair_count)::BIGINT AS pair_total, max(confirmed) AS last_confirmed
FROM parsed_tasks
JOIN (SELECT task_uuid AS uuid, max(observed_at) AS confirmed FROM task_polls
      WHERE status = 'COMPLETED' GROUP BY task_uuid) USING (uuid)
WHERE registration_type = 'GLD_Addition' AND bro_id <> '' GROUP BY bro_id
