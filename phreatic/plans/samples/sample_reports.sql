-- The samples with a complete visit, and their complete results.
-- uses: sample_visits
WITH results AS (
    SELECT *, struct_pack(parameter_no, unit, measured_value, quality_control_status) AS result
    FROM sample_rows WHERE parameter_no || unit || measured_value || quality_control_status IS NOT NULL
), in_field AS (
    SELECT sample_id, list(result ORDER BY row_no) AS field_measurements
    FROM results WHERE source_file = 'field' GROUP BY sample_id
), lab_rows AS (
    SELECT *,
           row_number() OVER (PARTITION BY sample_id ORDER BY responsible_laboratory_kvk NULLS FIRST,
                              analysis_date, analytical_technique, valuation_method, row_no) AS n,
           row_no = min(row_no) OVER lab AS opens_lab, row_no = min(row_no) OVER process AS opens_process,
           count(DISTINCT (analysis_date, analytical_technique, valuation_method)) OVER lab AS process_count,
           count(*) OVER process AS analysis_count
    FROM results WHERE source_file = 'lab' AND analysis_date || analytical_technique || valuation_method IS NOT NULL
    WINDOW lab AS (PARTITION BY sample_id, responsible_laboratory_kvk),
           process AS (PARTITION BY sample_id, responsible_laboratory_kvk, analysis_date, analytical_technique,
                                    valuation_method)
), in_lab AS (
    SELECT sample_id,
           list(struct_pack(responsible_laboratory_kvk, process_count) ORDER BY n) FILTER (opens_lab)
               AS laboratory_analyses,
           list(struct_pack(analysis_date := analysis_date::VARCHAR, analytical_technique, valuation_method,
                            analysis_count) ORDER BY n) FILTER (opens_process) AS analysis_processes,
           list(result ORDER BY n) AS analyses,
           list(struct_pack(limit_symbol, reporting_limit) ORDER BY n) AS analysis_limits
    FROM lab_rows GROUP BY sample_id
)
SELECT sample_id, gmw_bro_id, tube_number, quality_control_method,
       replace(strftime(visit.sampling_date_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS sampling_date_time,
       visit.sampling_operator, visit.pump_type, field_measurements, in_lab.* EXCLUDE (sample_id)
FROM sample_visits LEFT JOIN in_field USING (sample_id) LEFT JOIN in_lab USING (sample_id)
WHERE gmw_bro_id || tube_number || quality_control_method || visit.sampling_date_time || visit.sampling_standard
      || visit.pump_type || visit.abnormality_in_cooling || visit.abnormality_in_device || visit.polluted_by_engine
      || visit.filter_aerated || visit.ground_water_level_dropped_too_much || visit.abnormal_filter
      || visit.sample_aerated || visit.hose_reused || visit.temperature_difficult_to_measure IS NOT NULL
