-- Every location with its metadata as a JSON object, and the dossier id that its readings go to.
SELECT *, CASE WHEN json_type(meta, '$.bro.broid_gld_imbro') = 'VARCHAR'
               THEN meta ->> '$.bro.broid_gld_imbro' END AS bro_id
FROM (
    SELECT *, CASE WHEN json_type(TRY_CAST(extra_metadata AS JSON)) = 'OBJECT'
                   THEN extra_metadata ELSE '{}' END::JSON AS meta
    FROM locations
)
