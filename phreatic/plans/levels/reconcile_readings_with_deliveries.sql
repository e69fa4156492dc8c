-- Instants per dossier and type, by whether they are marked and whether they were delivered.
-- uses: dossier_readings, unpack_delivered_pairs
WITH store AS (
    SELECT bro_id, observation_type, instant, marked, level FROM dossier_readings
    QUALIFY row_number() OVER (PARTITION BY bro_id, observation_type, instant ORDER BY reading_id DESC) = 1
), delivered AS (
    SELECT bro_id, observation_type, instant, list(value) AS sent
    FROM unpack_delivered_pairs
    WHERE accepted AND bro_id IS NOT NULL AND observation_type IS NOT NULL AND instant IS NOT NULL
    GROUP BY ALL
)
SELECT bro_id, observation_type,
       count(*) FILTER (marked AND sent IS NOT NULL) AS confirmed,
       count(*) FILTER (marked AND sent IS NULL) AS marked_only,
       count(*) FILTER (NOT marked AND sent IS NOT NULL) AS mark_missing,
       count(*) FILTER (NOT marked AND sent IS NULL) AS waiting,
       count(*) FILTER (marked IS NULL) AS not_in_store,
       count(*) FILTER (marked IS NOT NULL AND len([v FOR v IN sent IF v IS NOT DISTINCT FROM level]) = 0)
           AS value_changed
FROM store FULL JOIN delivered USING (bro_id, observation_type, instant)
GROUP BY ALL
