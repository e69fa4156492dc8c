-- How each task stood 45 seconds after its first poll.
WITH in_time AS (
    SELECT *, min(observed_at) OVER (PARTITION BY task_uuid) AS first_seen FROM (SELECT DISTINCT * FROM task_polls)
    QUALIFY observed_at <= first_seen + INTERVAL 45 SECOND
)
SELECT task_uuid, first_seen, count(*) AS poll_count, count(*) FILTER (status = 'COMPLETED') > 0 AS completed,
       min(observed_at) FILTER (status = 'COMPLETED') AS completed_at,
       if(completed, 'COMPLETED', coalesce(arg_max(status, (observed_at, poll_id)), 'PENDING')) AS final_status,
       arg_min(bro_id, (observed_at, poll_id)) AS bro_id
FROM in_time GROUP BY task_uuid, first_seen
