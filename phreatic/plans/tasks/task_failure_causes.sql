-- The patterns in the error messages of failed tasks, ranked.
WITH listed AS (
    SELECT *, CASE WHEN regexp_full_match(regexp_replace(bro_errors, $$'[^'"\\]*'|"[^'"\\]*"$$, '""', 'g'),
                                          ' *\[ *""( *, *"")* *\] *')
                   THEN regexp_extract_all(bro_errors, $$['"]([^'"]*)['"]$$, 1) ELSE ['(none)'] END AS messages
    FROM upload_tasks WHERE status = 'FAILED'
)
SELECT regexp_replace(message, '\d+', '#', 'g') AS pattern, count(DISTINCT uuid) AS task_count,
       count(DISTINCT registration_type) AS type_count, min(created_at) AS first_seen,
       max(created_at) AS last_seen, min(uuid) AS example_uuid,
       rank() OVER (ORDER BY task_count DESC) AS cause_rank
FROM (SELECT *, unnest(messages) AS message FROM listed) GROUP BY pattern
