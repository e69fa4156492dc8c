-- Each reading as a time-value pair.
-- uses: coded_readings, location_limits
SELECT reading_id, series_id, local_time AS time, level AS value, status AS status_quality_control,
       reason AS censor_reason,
       CASE reason WHEN 'groterDanLimietwaarde' THEN upper_limit
                   WHEN 'kleinerDanLimietwaarde' THEN lower_limit END AS censoring_limitvalue
FROM coded_readings
LEFT JOIN level_series s USING (series_id)
LEFT JOIN (SELECT DISTINCT ON (code) * FROM location_limits ORDER BY uuid) l ON l.code = s.location_code
