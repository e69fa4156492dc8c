-- The start of each dossier that names its tube, and the closure of each closed level dossier.
SELECT bro_id, bro_domain || '_StartRegistration' AS document_type, object_id_accountable_party,
       groundwater_monitoring_nets, gmw_bro_id, tube_number
FROM dossiers WHERE bro_domain IN ('GLD', 'FRD') AND gmw_bro_id IS NOT NULL AND tube_number IS NOT NULL
UNION ALL BY NAME
SELECT bro_id, 'GLD_Closure' AS document_type, closed_on::VARCHAR AS event_date
FROM dossiers WHERE bro_domain = 'GLD' AND closed_on IS NOT NULL
