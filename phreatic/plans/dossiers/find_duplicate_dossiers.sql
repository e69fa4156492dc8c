-- The level dossiers that share tube and regime with the one to keep.
-- uses: duplicate_items
SELECT bro_id, first(bro_id) OVER (tube ORDER BY coalesce(len(observations), 0) DESC, registered_at NULLS LAST, bro_id)
           AS target_id,
       gmw_bro_id, tube_number, quality_regime, count(*) OVER tube AS group_size,
       coalesce(len(observations), 0) AS observation_count,
       bro_id IN (SELECT current_id FROM duplicate_items) AS listed
FROM dossiers WHERE bro_domain = 'GLD' AND gmw_bro_id || tube_number || quality_regime IS NOT NULL
WINDOW tube AS (PARTITION BY gmw_bro_id, tube_number, quality_regime)
QUALIFY bro_id <> target_id
