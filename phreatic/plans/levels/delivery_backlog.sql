-- The readings of each series, counted by their delivery state.
-- uses: typed_readings, series_eligibility, procedure_intervals
WITH judged AS (
    SELECT DISTINCT reading_id, series_id, CASE WHEN instant IS NOT NULL THEN time END AS good_time,
           CASE WHEN marked THEN 'delivered'
                WHEN instant IS NULL THEN 'bad_time'
                WHEN value IS NULL THEN 'no_value'
                WHEN series_id NOT IN (SELECT series_id FROM series_eligibility WHERE verdict = 'deliverable')
                    THEN 'series_skipped'
                WHEN NOT EXISTS (FROM procedure_intervals p
                                 WHERE p.series_id = r.series_id AND r.time BETWEEN valid_from AND valid_to)
                    THEN 'no_procedure'
                ELSE 'due' END AS state
    FROM typed_readings r
)
SELECT series_id, state, count(*) AS reading_count, min(good_time) AS first_time, max(good_time) AS last_time
FROM judged GROUP BY ALL
