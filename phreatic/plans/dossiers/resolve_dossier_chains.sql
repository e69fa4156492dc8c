-- Where each retired dossier ends up, found by walking back from the dossiers that stay.
-- uses: duplicate_items
WITH RECURSIVE pointers AS (
    SELECT current_id, arg_min(target_id, row_no) AS direct_target
    FROM duplicate_items WHERE current_id <> target_id GROUP BY current_id
), walk AS (
    SELECT current_id, direct_target AS final_target, 1::BIGINT AS hops
    FROM pointers WHERE direct_target NOT IN (SELECT current_id FROM pointers)
    UNION ALL
    SELECT p.current_id, final_target, hops + 1 FROM pointers p JOIN walk w ON p.direct_target = w.current_id
)
SELECT current_id, direct_target, final_target, hops, hops IS NULL AS in_cycle
FROM pointers LEFT JOIN walk USING (current_id)
