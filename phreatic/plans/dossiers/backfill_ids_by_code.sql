-- The locations that the ids sheet writes a dossier id to.
-- uses: parsed_locations
SELECT uuid, code, l.bro_id AS previous_bro_id, w.bro_id,
       json_merge_patch(meta, to_json({'bro': {'broid_gld_imbro': w.bro_id}}))::VARCHAR AS extra_metadata
FROM (SELECT DISTINCT ON (code) * FROM parsed_locations ORDER BY uuid) l
JOIN worklists w ON w.object_id_accountable_party = l.code
WHERE sheet = 'ids' AND w.bro_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY row_no DESC) = 1
