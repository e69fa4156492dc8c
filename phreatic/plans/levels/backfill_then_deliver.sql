-- What becomes due at each location whose dossier id the worksheet changes.
-- uses: backfill_ids_by_code, series_eligibility, procedure_intervals, typed_readings
WITH due AS (
    SELECT e.location_uuid, e.series_id, p.procedure_no, count(*) AS n, min(time) AS earliest, max(time) AS latest
    FROM series_eligibility e
    JOIN procedure_intervals p USING (series_id)
    JOIN typed_readings r ON r.series_id = e.series_id AND r.time BETWEEN p.valid_from AND p.valid_to
    WHERE NOT marked AND value IS NOT NULL AND instant IS NOT NULL
      AND observation_type || process_reference || evaluation_procedure || measurement_instrument_type IS NOT NULL
    GROUP BY ALL
)
SELECT b.uuid AS location_uuid, previous_bro_id, bro_id,
       coalesce(sum((n + 6999) // 7000), 0)::BIGINT AS task_count, coalesce(sum(n), 0)::BIGINT AS pair_total,
       min(earliest)[:10] AS begin_position, max(latest)[:10] AS end_position
FROM backfill_ids_by_code b LEFT JOIN due ON due.location_uuid = b.uuid
WHERE bro_id IS DISTINCT FROM previous_bro_id
GROUP BY ALL
