-- Each well's unregistered events in the order in which they are sent.
-- uses: well_event_documents, tube_event_documents, electrode_status_documents, standing_wells, parsed_tasks
WITH documents AS (
    SELECT change_id, bro_id, registration_type AS kind, event_date FROM well_event_documents
    UNION ALL
    SELECT min(change_id), bro_id, kind, event_date
    FROM change_log JOIN (SELECT bro_id, kind, event_date FROM tube_event_documents
                          UNION ALL
                          SELECT bro_id, 'GMW_ElectrodeStatus', event_date FROM electrode_status_documents)
        USING (bro_id, kind, event_date)
    GROUP BY bro_id, kind, event_date
), logged AS (
    SELECT bro_id, registration_type AS kind, coalesce(doc -> 'eventDate', doc -> 'event_date') AS given,
           CASE WHEN json_type(given) = 'VARCHAR' THEN given ->> '$' END AS event_date
    FROM parsed_tasks
    WHERE status IN ('COMPLETED', 'UNFINISHED') AND request_type IN ('registration', 'insert')
      AND regexp_full_match(registration_type, 'GMW_((GroundLevel|Positions)(Measuring)?|(Tube|Electrode)Status|Shift|'
                            || 'Insertion|Maintainer|Owner|Removal|WellHeadProtector|Lengthening|Shortening)')
), days AS (
    SELECT event_date, TRY_CAST(left(event_date || '-01-01', 10) AS DATE) AS day
    FROM (SELECT event_date FROM documents UNION SELECT event_date FROM logged)
    WHERE regexp_full_match(event_date, '\d{4}(-\d\d){0,2}') AND event_date NOT LIKE '0000%' AND day IS NOT NULL
), registered AS (
    SELECT bro_id, kind, day AS resulting FROM logged JOIN days USING (event_date)
), repaired AS (
    SELECT change_id, bro_id, kind, day,
           CASE WHEN regexp_full_match(well_construction_date, '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(well_construction_date AS DATE) END AS built,
           if(day < built, built::VARCHAR, event_date) AS event_date, greatest(day, built) AS resulting
    FROM documents JOIN days USING (event_date) LEFT JOIN standing_wells USING (bro_id)
)
SELECT change_id, bro_id, kind, event_date, row_number() OVER line - 1 AS send_no,
       lag(change_id) OVER line AS after_change_id, if(resulting < latest, 'insert', 'registration') AS request_type,
       CASE WHEN resulting < latest THEN 'eigenCorrectie' END AS correction_reason
FROM repaired ANTI JOIN registered USING (bro_id, kind, resulting)
LEFT JOIN (SELECT bro_id, max(resulting) AS latest FROM registered GROUP BY bro_id) USING (bro_id)
WINDOW line AS (PARTITION BY bro_id ORDER BY day, change_id)
