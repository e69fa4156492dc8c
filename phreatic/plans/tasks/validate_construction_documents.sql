-- The faults in the logged well constructions.
-- uses: document_values
SELECT uuid, path, code FROM document_values WHERE registration_type = 'GMW_Construction' AND code IS NOT NULL
