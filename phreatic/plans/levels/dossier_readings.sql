-- Each timed reading of a level series, under every dossier that its location code leads to.
-- uses: typed_readings, location_limits
SELECT r.*, l.bro_id, if(s.observation_type = 28, 'controlemeting', 'reguliereMeting') AS observation_type
FROM typed_readings r
JOIN level_series s USING (series_id)
JOIN location_limits l ON l.code = s.location_code
WHERE s.observation_type IN (28, 911) AND r.instant IS NOT NULL
