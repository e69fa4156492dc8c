-- The tasks that are not stuck on an invalid document.
SELECT uuid, registration_type, status, log, bro_id, updated_at FROM upload_tasks
WHERE status <> 'PROCESSING' OR log IS DISTINCT FROM 'XML is not valid'
