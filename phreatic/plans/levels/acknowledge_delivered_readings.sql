-- The unmarked readings that an accepted task carried.
-- uses: carried_readings
SELECT DISTINCT reading_id, series_id, time, value, 'V' AS validation_code, detection_limit, flag, comment,
       last_modified
FROM carried_readings WHERE accepted
