-- The verdict on each dossier id that a location holds.
-- uses: parsed_locations
WITH noted AS (
    SELECT uuid, code, metadata_key, meta ->> ('$.bro.' || metadata_key) AS id
    FROM (SELECT *, unnest(['broid_gld_imbro', 'gldIdImbro', 'gldIdImbroA']) AS metadata_key FROM parsed_locations)
    WHERE json_type(meta, '$.bro.' || metadata_key) = 'VARCHAR' AND id <> ''
)
SELECT uuid AS location_uuid, metadata_key, id AS bro_id,
       CASE WHEN d.bro_id IS NULL THEN 'unknown'
            WHEN quality_regime IS DISTINCT FROM if(metadata_key = 'gldIdImbroA', 'IMBRO/A', 'IMBRO')
                THEN 'wrong_regime'
            WHEN object_id_accountable_party IS NOT NULL AND object_id_accountable_party IS DISTINCT FROM code
                THEN 'other_object'
            WHEN closed_on IS NOT NULL THEN 'closed' ELSE 'ok' END AS verdict,
       count(DISTINCT uuid) OVER (PARTITION BY id) AS location_count
FROM noted LEFT JOIN dossiers d ON d.bro_id = id AND d.bro_domain = 'GLD'
