-- The chunks of due readings with their pairs. The task id is left out.
-- uses: due_readings, coded_readings, location_limits
WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY location_uuid, series_id, procedure_no
                                  ORDER BY time, reading_id) - 1) // 7000 AS chunk_no
    FROM due_readings WHERE complete
)
SELECT location_uuid, n.series_id, procedure_no, chunk_no, n.bro_id,
       printf('%s: IMBRO %s %s-%s (2025-07-04T12:00:00Z)', n.bro_id, observation_type, valid_from,
              if(open_ended, 'None', valid_to)) AS request_reference,
       observation_type, process_reference, evaluation_procedure, measurement_instrument_type,
       air_pressure_compensation_type,
       CASE observation_type WHEN 'reguliereMeting' THEN 'voorlopig' END AS validation_status,
       min(time)[:10] AS begin_position, max(time)[:10] AS end_position, max(time) AS result_time,
       count(*) AS pair_count,
       list({'time': local_time, 'value': c.level, 'status_quality_control': status, 'censor_reason': reason,
             'censoring_limitvalue': CASE reason WHEN 'groterDanLimietwaarde' THEN upper_limit
                                                 WHEN 'kleinerDanLimietwaarde' THEN lower_limit END}
            ORDER BY time, reading_id) AS pairs
FROM numbered n
JOIN (SELECT DISTINCT * FROM coded_readings) c USING (reading_id)
JOIN location_limits l ON l.uuid = location_uuid
GROUP BY ALL
