-- The complete electromagnetic measurements.
SELECT * FROM (
    SELECT change_id, bro_id, event_date AS measurement_date, unnest(emm)
    FROM change_log WHERE kind = 'FRD_EmmMeasurement'
)
WHERE COLUMNS(*) IS NOT NULL
