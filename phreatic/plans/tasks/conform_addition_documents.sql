-- The sound additions in typed form. The three ids are left out.
-- uses: sound_objects
WITH pairs AS (
    SELECT uuid, list({'time': f['time'], 'value': f['value']::DOUBLE,
                       'status_quality_control': coalesce(f['status_quality_control'], 'onbekend'),
                       'censor_reason': f['censor_reason'],
                       'censoring_limitvalue': f['censoring_limitvalue']::DOUBLE} ORDER BY place) AS listed
    FROM sound_objects WHERE len(place) = 1 GROUP BY uuid
)
SELECT uuid, f['date'] AS document_date,
       len([id FOR id IN [f['observation_id'], f['observation_process_id'], f['measurement_timeseries_id']]
            IF coalesce(id, '') = '']) AS ids_generated,
       CASE f['observation_type'] WHEN 'controlemeting' THEN NULL
            WHEN 'reguliereMeting' THEN coalesce(nullif(f['validation_status'], ''), 'onbekend')
            ELSE f['validation_status'] END AS validation_status,
       f['investigator_kvk'] AS investigator_kvk, f['observation_type'] AS observation_type,
       f['process_reference'] AS process_reference, f['evaluation_procedure'] AS evaluation_procedure,
       f['measurement_instrument_type'] AS measurement_instrument_type,
       f['air_pressure_compensation_type'] AS air_pressure_compensation_type,
       f['begin_position'] AS begin_position, f['end_position'] AS end_position, f['result_time'] AS result_time,
       coalesce(listed, []) AS pairs
FROM sound_objects LEFT JOIN pairs USING (uuid) WHERE registration_type = 'GLD_Addition' AND len(place) = 0
