-- The completed additions, their readings and their dossiers.
-- uses: parsed_tasks
SELECT count(*) AS task_count, coalesce(sum(pair_count), 0)::BIGINT AS pair_total,
       count(DISTINCT [bro_id]) AS dossier_count
FROM parsed_tasks WHERE status = 'COMPLETED' AND registration_type = 'GLD_Addition'
