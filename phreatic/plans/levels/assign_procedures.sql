-- The dossier and procedure of each undelivered reading.
-- uses: due_readings
SELECT location_uuid, bro_id, series_id, procedure_no, reading_id, time, value FROM due_readings
