-- What happens to each retired dossier when it is merged straight into the one that finally stays.
-- uses: merge_duplicate_dossiers, resolve_dossier_chains
SELECT DISTINCT ON (current_id) row_no, item_no, final_target AS target_id, current_id, action, tasks_moved
FROM merge_duplicate_dossiers m JOIN resolve_dossier_chains USING (current_id)
WHERE NOT in_cycle AND current_id <> m.target_id
ORDER BY row_no, item_no
