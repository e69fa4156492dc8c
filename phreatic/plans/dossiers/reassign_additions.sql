-- The deletion and the registration that move each addition of a retired dossier.
-- uses: merge_duplicate_dossiers, parsed_tasks
WITH steps AS (
    SELECT *, unnest([0, 1])::BIGINT AS step
    FROM merge_duplicate_dossiers JOIN parsed_tasks ON bro_id = current_id
    WHERE action = 'moved' AND registration_type = 'GLD_Addition'
), patched AS (
    SELECT *, json_merge_patch(meta, CASE
        WHEN step = 0 THEN json_object('correctionReason', 'eigenCorrectie')
        WHEN json_type(meta, 'requestReference') = 'VARCHAR'
        THEN json_object('correctionReason', NULL, 'broId', target_id,
                         'requestReference', replace(meta ->> 'requestReference', current_id, target_id))
        ELSE json_object('correctionReason', NULL, 'broId', target_id) END) AS m
    FROM steps
)
SELECT row_no, item_no, uuid AS source_uuid, step, if(step = 0, 'delete', 'registration') AS request_type,
       'PENDING' AS status, 0::DOUBLE AS progress, '' AS log, '' AS bro_id, '' AS bro_delivery_url, project_number,
       CASE json_type(m, 'broId') WHEN 'VARCHAR' THEN m ->> 'broId' END AS metadata_bro_id,
       CASE json_type(m, 'correctionReason') WHEN 'VARCHAR' THEN m ->> 'correctionReason' END AS correction_reason,
       CASE json_type(m, 'requestReference') WHEN 'VARCHAR' THEN m ->> 'requestReference' END AS request_reference,
       m::VARCHAR AS metadata, sourcedocument_data
FROM patched
