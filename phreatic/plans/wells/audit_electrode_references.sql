-- Whether the electrode in each role of each configuration exists and is ready.
-- uses: standing_tubes
WITH roles AS (
    SELECT change_id, bro_id, electrode_role,
           CAST(config ->> (electrode_role || '_cable_number') AS BIGINT) AS cable_number,
           CAST(config ->> (electrode_role || '_electrode_number') AS BIGINT) AS electrode_number
    FROM (SELECT change_id, bro_id, to_json(configuration) AS config,
                 unnest(['measurement_e1', 'measurement_e2', 'current_e1', 'current_e2']) AS electrode_role
          FROM change_log WHERE kind = 'FRD_GemConfiguration')
), found AS (
    SELECT r.*, t.uuid,
           [e FOR e IN flatten([c.electrodes FOR c IN t.geo_ohm_cables IF c.cable_number = r.cable_number])
            IF e.electrode_number = r.electrode_number][1] AS hit
    FROM roles r LEFT JOIN dossiers d USING (bro_id) LEFT JOIN standing_tubes t USING (gmw_bro_id, tube_number)
)
SELECT change_id, electrode_role, bro_id, cable_number, electrode_number,
       CASE WHEN uuid IS NULL THEN 'no_tube' WHEN hit IS NULL THEN 'no_electrode'
            WHEN hit.electrode_status IS DISTINCT FROM 'gebruiksklaar' THEN 'not_ready' ELSE 'ok' END AS verdict,
       hit.electrode_position
FROM found
