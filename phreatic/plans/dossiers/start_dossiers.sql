-- Each start row that names its networks, once per earlier start task of its object.
-- uses: parsed_worklists, start_tasks
SELECT row_no, row_number() OVER (PARTITION BY row_no ORDER BY created_at, uuid) - 1 AS match_no,
       task_bro_id AS earlier_bro_id, object_id_accountable_party, gmw_bro_id, tube_number,
       items AS monitoring_nets, delivery_accountable_party::VARCHAR AS delivery_accountable_party,
       project_number::VARCHAR AS project_number, 'GLD_StartRegistration' AS registration_type,
       'registration' AS request_type, 'IMBRO' AS quality_regime
FROM parsed_worklists LEFT JOIN start_tasks USING (object_id_accountable_party)
WHERE sheet = 'start' AND items IS NOT NULL
