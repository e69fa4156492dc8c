-- The latest revision per series and time.
-- uses: typed_readings
SELECT series_id, time, reading_id, value, flag, detection_limit, validation_code, comment, last_modified
FROM typed_readings WHERE instant IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, time ORDER BY reading_id DESC) = 1
