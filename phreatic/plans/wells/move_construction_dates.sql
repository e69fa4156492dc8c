-- The listed date corrections, with the well's parts where it can be rebuilt.
-- uses: rebuild_well_constructions
SELECT row_no, gmw AS bro_id,
       CASE WHEN w.bro_id IS NOT NULL THEN 'ready'
            WHEN gmw IN (SELECT bro_id FROM wells) THEN 'invalid_well' ELSE 'unknown_well' END AS outcome,
       left(internal_id, -2) AS object_id_accountable_party, left(internal_id, -2) AS delivery_accountable_party,
       new_date AS well_construction_date, old_date AS date_to_be_corrected, '5871' AS project_number,
       'move' AS request_type, 'IMBRO' AS quality_regime, 'eigenCorrectie' AS correction_reason,
       nitg_code, delivered_location, monitoring_tubes, tube_tops, tube_bodies, tube_screens, tube_ends,
       geo_ohm_cables, electrodes
FROM worklists LEFT JOIN rebuild_well_constructions w ON w.bro_id = gmw
WHERE sheet = 'move' AND gmw LIKE 'GMW%' AND internal_id LIKE '%-1'
