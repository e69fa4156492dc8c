-- Each worksheet row set against the registered well and tube.
-- uses: standing_tubes
WITH compared AS (
    SELECT row_no, putnaam, w.bro_id, t.uuid IS NOT NULL AS found,
           [f.name FOR f IN [
               {'name': 'ground_level_position', 'a': ground_level_position, 'b': maaiveldpositie},
               {'name': 'plain_tube_part_length', 'a': plain_tube_part_length, 'b': lengte_stijgbuisdeel},
               {'name': 'screen_length', 'a': screen_length, 'b': filterlengte},
               {'name': 'tube_top_position', 'a': tube_top_position, 'b': positie_bovenkantbuis}]
            IF abs(f.a - f.b) > 0.0005 OR (f.a IS NULL) <> (f.b IS NULL)]
           || if(well_construction_date IS DISTINCT FROM inrichtingsdatum, ['well_construction_date'], []) AS fields
    FROM construction_sheet
    LEFT JOIN (SELECT DISTINCT ON (nitg_code) * FROM wells WHERE bro_id IS NOT NULL ORDER BY uuid) w
           ON w.nitg_code = left(putnaam, -1)
    LEFT JOIN standing_tubes t ON t.gmw_bro_id = w.bro_id AND t.tube_number = filternummer
    WHERE length(putnaam) >= 2
)
SELECT row_no, putnaam, bro_id,
       CASE WHEN bro_id IS NULL THEN 'new_well' WHEN NOT found THEN 'new_tube'
            WHEN len(fields) > 0 THEN 'changed' ELSE 'same' END AS verdict,
       if(found, fields, []) AS changed_fields
FROM compared
