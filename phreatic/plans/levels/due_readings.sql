-- Each pending reading with every deliverable location and every procedure that covers it.
-- uses: typed_readings, series_eligibility, procedure_intervals
SELECT e.location_uuid, e.bro_id, r.*, p.* EXCLUDE (series_id),
       p.observation_type || process_reference || evaluation_procedure || measurement_instrument_type
           IS NOT NULL AS complete
FROM typed_readings r
JOIN series_eligibility e ON e.series_id = r.series_id AND e.verdict = 'deliverable'
JOIN procedure_intervals p ON p.series_id = r.series_id AND r.time BETWEEN p.valid_from AND p.valid_to
WHERE NOT r.marked AND r.value IS NOT NULL AND r.instant IS NOT NULL
