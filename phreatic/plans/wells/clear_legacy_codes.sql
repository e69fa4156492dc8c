-- The replacement document of each well record that has a legacy code.
-- uses: rebuild_well_constructions
SELECT r.uuid, bro_id, 'Correctie_' || if(w.nitg_code = '', bro_id, w.nitg_code) AS object_id_accountable_party,
       NULL::VARCHAR AS nitg_code, '00000042' AS delivery_accountable_party, '981' AS project_number,
       'replace' AS request_type, 'IMBRO/A' AS quality_regime, 'inOnderzoek' AS correction_reason,
       w.well_construction_date, w.delivered_location, monitoring_tubes, tube_tops, tube_bodies, tube_screens,
       tube_ends, geo_ohm_cables, electrodes
FROM wells r JOIN rebuild_well_constructions w USING (bro_id) WHERE r.nitg_code IS NOT NULL
