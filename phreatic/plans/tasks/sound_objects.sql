-- Each object within a faultless addition or construction: its list positions and its values by name.
-- uses: document_values
SELECT uuid, registration_type, CAST(regexp_extract_all(path, '\d+') AS BIGINT[]) AS place,
       map(list(regexp_extract(path, '[a-z_]+$')),
           list(if(json_type(v) = 'ARRAY', json_array_length(v)::VARCHAR, v ->> '$'))) AS f
FROM document_values
WHERE uuid NOT IN (SELECT uuid FROM document_values WHERE code IS NOT NULL) AND NOT regexp_matches(path, '\d$')
GROUP BY ALL
