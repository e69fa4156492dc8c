-- The locations that name a retired dossier, pointed to the one that stays.
-- uses: parsed_locations, resolve_dossier_chains
SELECT uuid, code, current_id AS previous_bro_id, if(in_cycle, current_id, final_target) AS bro_id,
       NOT in_cycle AS repointed,
       if(in_cycle, meta, json_merge_patch(meta, to_json({'bro': {'broid_gld_imbro': final_target}})))::VARCHAR
           AS extra_metadata
FROM parsed_locations l JOIN resolve_dossier_chains ON l.bro_id = current_id
