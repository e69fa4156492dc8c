-- The complete network events. A partial end date goes to the column of its shape.
WITH shaped AS (
    SELECT *, regexp_replace(event_date, '\d', '0', 'g') AS shape, kind = 'GMN_MeasuringPointEndDate' AS ends
    FROM change_log
)
SELECT change_id, bro_id AS network_id, kind AS registration_type,
       CASE WHEN NOT ends OR shape = '0000-00-00' THEN shaped.event_date END AS event_date,
       CASE WHEN ends AND shape = '0000-00' THEN shaped.event_date END AS year_month,
       CASE WHEN ends AND shape = '0000' THEN shaped.event_date END AS end_year,
       CASE WHEN ends AND coalesce(shape, '') NOT IN ('0000-00-00', '0000-00', '0000')
            THEN 'onbekend' END AS void_reason,
       measuring_point_code, gmw_bro_id, tube_number
FROM shaped
WHERE (ends OR kind IN ('GMN_MeasuringPoint', 'GMN_TubeReference') AND shaped.event_date IS NOT NULL)
  AND measuring_point_code || gmw_bro_id || tube_number IS NOT NULL
UNION ALL BY NAME
SELECT change_id, bro_id AS network_id, kind AS registration_type, event_date AS end_date_monitoring
FROM change_log WHERE kind = 'GMN_Closure' AND event_date IS NOT NULL
