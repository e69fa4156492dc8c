-- Progress per owner, type and month, with subtotals.
-- uses: parsed_tasks
SELECT (3 - grouping(data_owner) - grouping(registration_type) - grouping(created_month))::BIGINT AS depth,
       data_owner, registration_type, created_month, count(*) AS task_count,
       count(*) FILTER (status = 'COMPLETED') AS completed, count(*) FILTER (status = 'UNFINISHED') AS unfinished,
       count(*) FILTER (status = 'FAILED') AS failed,
       count(*) FILTER (status IN ('PENDING', 'PROCESSING')) AS in_progress, sum(delivered)::BIGINT AS pair_total,
       count(DISTINCT bro_id) FILTER (status = 'COMPLETED' AND bro_id <> '') AS object_count
FROM (SELECT *, strftime(created_at, '%Y-%m') AS created_month,
             if(status = 'COMPLETED' AND registration_type = 'GLD_Addition', pair_count, 0) AS delivered
      FROM parsed_tasks)
GROUP BY ROLLUP (data_owner, registration_type, created_month) HAVING count(*) > 0
