-- Each dated well event with the state of the tasks that tried to deliver it.
-- uses: task_metadata
SELECT e.*,
       CASE WHEN count(uuid) = 0 THEN 'not_sent' WHEN bool_or(status IN ('COMPLETED', 'UNFINISHED')) THEN 'delivered'
            WHEN bool_or(status IN ('PENDING', 'PROCESSING')) THEN 'in_progress' ELSE 'failed' END AS state,
       count(uuid) AS attempts, last(uuid ORDER BY created_at, uuid) AS last_task_uuid
FROM (SELECT bro_id, kind, event_date, min(recorded_at) AS recorded_at FROM change_log
      WHERE starts_with(kind, 'GMW_') AND event_date IS NOT NULL GROUP BY ALL) e
LEFT JOIN (SELECT *, coalesce(doc -> 'eventDate', doc -> 'event_date') AS dated FROM task_metadata
           WHERE request_type IS DISTINCT FROM 'delete' AND json_type(target) = 'VARCHAR'
             AND json_type(dated) = 'VARCHAR')
       ON (target ->> '$') = e.bro_id AND registration_type = kind AND (dated ->> '$') = event_date
GROUP BY e.bro_id, kind, event_date, recorded_at
