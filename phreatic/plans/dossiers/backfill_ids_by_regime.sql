-- The locations that completed start registrations write to. The metadata is left out, because a
-- merge patch cannot write a null.
-- uses: parsed_locations, parsed_tasks
WITH started AS (
    SELECT uuid, created_at, [bro_id] AS id, (meta ->> 'qualityRegime') IS NOT DISTINCT FROM 'IMBRO' AS strict,
           printf('%s-%03d', doc ->> 'gmwBroId', TRY_CAST(doc ->> 'tubeNumber' AS BIGINT)) AS code
    FROM parsed_tasks
    WHERE status = 'COMPLETED' AND registration_type = 'GLD_StartRegistration'
      AND json_type(doc, 'gmwBroId') = 'VARCHAR' AND regexp_full_match(doc ->> 'tubeNumber', '\d+(\.0+)?')
), latest AS (
    SELECT code, arg_max(id, (created_at, uuid)) FILTER (strict) AS imbro,
           arg_max(id, (created_at, uuid)) FILTER (NOT strict) AS imbro_a
    FROM started GROUP BY code
)
SELECT uuid, code,
       CASE WHEN imbro IS NOT NULL THEN imbro[1]
            WHEN json_type(meta, '$.bro.gldIdImbro') = 'VARCHAR' THEN meta ->> '$.bro.gldIdImbro'
       END AS gld_id_imbro,
       CASE WHEN imbro_a IS NOT NULL THEN imbro_a[1]
            WHEN json_type(meta, '$.bro.gldIdImbroA') = 'VARCHAR' THEN meta ->> '$.bro.gldIdImbroA'
       END AS gld_id_imbro_a
FROM (SELECT DISTINCT ON (code) * FROM parsed_locations ORDER BY uuid) JOIN latest USING (code)
