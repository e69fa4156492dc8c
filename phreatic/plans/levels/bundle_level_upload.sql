-- One bulk upload per location, series and procedure. The bundle id is left out.
-- uses: due_readings
SELECT location_uuid, series_id, procedure_no, bro_id, 'IMBRO' AS quality_regime, observation_type,
       process_reference, evaluation_procedure, measurement_instrument_type, air_pressure_compensation_type,
       min(time)[:10] AS begin_position, max(time)[:10] AS end_position, max(time) AS result_time,
       count(*) AS row_count
FROM due_readings WHERE complete GROUP BY ALL
