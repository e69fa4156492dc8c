-- Each level dossier with the lowest id that it is connected to.
-- uses: duplicate_items
WITH RECURSIVE level AS (
    FROM dossiers WHERE bro_domain = 'GLD'
), listed AS (
    SELECT row_no, current_id AS bro_id FROM duplicate_items WHERE current_id IN (SELECT bro_id FROM level)
), links AS (
    SELECT x.bro_id AS a, y.bro_id AS b FROM level x JOIN level y USING (gmw_bro_id, tube_number, quality_regime)
    UNION
    SELECT x.bro_id, y.bro_id FROM level x JOIN level y USING (object_id_accountable_party, quality_regime)
    UNION
    SELECT x.bro_id, y.bro_id FROM listed x JOIN listed y USING (row_no)
), reach AS (
    SELECT bro_id, bro_id AS reached FROM level
    UNION
    SELECT bro_id, b FROM reach JOIN links ON a = reached
)
SELECT bro_id, group_id, count(*) OVER whole AS group_size,
       count(DISTINCT tube_number || ' ' || gmw_bro_id) OVER whole AS tube_count
FROM level JOIN (SELECT bro_id, min(reached) AS group_id FROM reach GROUP BY bro_id) USING (bro_id)
WINDOW whole AS (PARTITION BY group_id)
