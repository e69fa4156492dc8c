-- The locations that name a dossier, with their censoring limits.
-- uses: parsed_locations
SELECT uuid, code, bro_id, limits[1] AS upper_limit, limits[2] AS lower_limit
FROM (
    SELECT *, [CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      OR regexp_full_match(v ->> '$', '-?\d+(\.\d+)?')
                    THEN CAST(v ->> '$' AS DOUBLE) END
               FOR v IN [json_extract(meta, '$.bro.temporal_data[0].referenceLevel'),
                         json_extract(meta, '$.bro.filterBottomDepth')]] AS limits
    FROM parsed_locations
)
WHERE bro_id IS NOT NULL
