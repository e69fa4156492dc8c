-- The faults in the logged level additions.
-- uses: document_values
SELECT uuid, path, code FROM document_values WHERE registration_type = 'GLD_Addition' AND code IS NOT NULL
