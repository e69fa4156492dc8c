-- The locations whose readings wait for a dossier id, with the open dossier that fits best.
-- uses: parsed_locations, typed_readings
WITH waiting AS (
    SELECT uuid AS location_uuid, l.code, count(DISTINCT reading_id) AS waiting_readings
    FROM (SELECT DISTINCT ON (code) * FROM parsed_locations ORDER BY uuid) l
    JOIN level_series s ON s.location_code = l.code AND s.observation_type IN (28, 911)
    JOIN typed_readings USING (series_id)
    WHERE coalesce(bro_id, '') = '' AND NOT marked AND value IS NOT NULL AND instant IS NOT NULL
    GROUP BY ALL
)
SELECT waiting.*, if(count(bro_id) = 0, 'start', 'note') AS action,
       first(bro_id ORDER BY coalesce(len(observations), 0) DESC, bro_id) AS bro_id, count(bro_id) AS candidate_count
FROM waiting
LEFT JOIN dossiers ON object_id_accountable_party = code AND bro_domain = 'GLD' AND quality_regime = 'IMBRO'
                  AND closed_on IS NULL
GROUP BY location_uuid, code, waiting_readings
