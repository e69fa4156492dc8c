-- What happens to each dossier that the duplicates sheet retires.
-- uses: duplicate_items
SELECT *, if(current_id IN (SELECT bro_id FROM dossiers WHERE len(observations) > 0), 'moved', 'skipped') AS action,
       (SELECT count(*) FROM upload_tasks JOIN dossiers USING (bro_id)
        WHERE registration_type = 'GLD_Addition' AND bro_id = current_id AND len(observations) > 0) AS tasks_moved
FROM duplicate_items WHERE item_no > 0
