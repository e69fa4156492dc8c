-- Whether each location's hand and sensor series can be delivered.
-- uses: parsed_locations, procedure_intervals
WITH slots AS (
    SELECT l.uuid AS location_uuid, l.series_type, l.bro_id, count(s.series_id) AS series_count,
           CASE WHEN count(s.series_id) = 1 THEN min(s.series_id) END AS series_id
    FROM (SELECT *, unnest([28, 911])::BIGINT AS series_type FROM parsed_locations) l
    LEFT JOIN level_series s ON s.location_code = l.code AND s.observation_type = l.series_type
    GROUP BY l.uuid, l.series_type, l.bro_id
)
SELECT *, CASE WHEN bro_id IS NULL THEN 'no_dossier'
               WHEN series_count = 0 THEN 'no_series'
               WHEN series_count > 1 THEN 'ambiguous'
               WHEN series_id NOT IN (SELECT series_id FROM procedure_intervals) THEN 'no_procedure'
               ELSE 'deliverable' END AS verdict
FROM slots
