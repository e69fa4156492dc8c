-- Levels above the tube top of their day or below the filter bottom.
-- uses: typed_readings, location_limits, tube_top_history
SELECT DISTINCT reading_id, series_id, time, level,
       CASE WHEN level > coalesce(h.tube_top_position, upper_limit) THEN 'above'
            WHEN level < lower_limit THEN 'below' END AS side,
       if(side = 'above', coalesce(h.tube_top_position, upper_limit), lower_limit) AS limit_value,
       side = 'above' AND h.tube_top_position IS NOT NULL AS from_history
FROM typed_readings r
JOIN level_series s USING (series_id)
JOIN (SELECT DISTINCT ON (code) * FROM location_limits ORDER BY uuid) l ON l.code = s.location_code
LEFT JOIN dossiers d ON d.bro_id = l.bro_id
LEFT JOIN tube_top_history h ON h.bro_id = d.gmw_bro_id AND h.tube_number = d.tube_number
     AND instant::DATE >= h.valid_from AND instant::DATE < coalesce(h.valid_to, 'infinity')
WHERE s.observation_type IN (28, 911) AND instant IS NOT NULL AND side IS NOT NULL
