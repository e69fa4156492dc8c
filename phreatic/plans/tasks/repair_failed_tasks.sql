-- The failed tasks as they stand after repair.
-- uses: parsed_tasks
WITH judged AS (
    SELECT *, regexp_extract_all(bro_errors, '\d{4}-\d\d-\d\d')[2] AS built,
           (bro_errors LIKE '%mag niet voor de laatst geregistreerde gebeurtenis%') IS true AS order_fixed,
           (bro_errors LIKE '%moet liggen na of op de inrichtingsdatum%' AND built IS NOT NULL) AS date_fixed,
           (bro_errors LIKE '%Dit brondocument is al eerder via het bronhouderportaal aangeleverd aan de BRO%')
               IS true AS closed,
           if(order_fixed, json_merge_patch(meta, '{"correctionReason": "eigenCorrectie"}'), meta) AS m,
           if(date_fixed, json_merge_patch(doc, json_object('eventDate', built)), doc) AS d
    FROM parsed_tasks WHERE status = 'FAILED'
)
SELECT uuid, order_fixed, date_fixed, closed, if(closed, 'COMPLETED', status) AS status,
       if(closed, 100, progress) AS progress, if(closed, '', log) AS log,
       if(order_fixed, 'insert', request_type) AS request_type,
       CASE json_type(m, 'correctionReason') WHEN 'VARCHAR' THEN m ->> 'correctionReason' END AS correction_reason,
       CASE json_type(d, 'eventDate') WHEN 'VARCHAR' THEN d ->> 'eventDate' END AS event_date,
       if(order_fixed, m::VARCHAR, metadata) AS metadata,
       if(date_fixed, d::VARCHAR, sourcedocument_data) AS sourcedocument_data
FROM judged
