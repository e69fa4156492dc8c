-- Each unmarked reading with every logged task that carried it.
-- uses: dossier_readings, unpack_delivered_pairs
SELECT r.*, p.uuid, p.accepted
FROM dossier_readings r JOIN unpack_delivered_pairs p USING (bro_id, observation_type, instant)
WHERE NOT r.marked AND r.value IS NOT NULL AND r.level IS NOT DISTINCT FROM p.value
