-- The queue of each task, with its status and request type after any repair.
-- uses: repair_failed_tasks
SELECT uuid,
       CASE WHEN t.status IN ('COMPLETED', 'UNFINISHED') THEN 'done'
            WHEN t.status = 'PROCESSING' AND t.log = 'XML is not valid' THEN 'purge'
            WHEN t.status IN ('PENDING', 'PROCESSING') THEN 'waiting'
            WHEN order_fixed OR date_fixed OR closed THEN 'repaired' ELSE 'manual' END AS queue,
       coalesce(r.status, t.status) AS status, coalesce(r.request_type, t.request_type) AS request_type
FROM upload_tasks t LEFT JOIN repair_failed_tasks r USING (uuid)
