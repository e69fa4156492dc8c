-- The complete tube events, one per well, kind and date.
WITH masked AS (
    SELECT change_id, bro_id, kind, event_date, tube_number,
           kind = 'GMW_TubeStatus' AS is_status, kind = 'GMW_Lengthening' AS is_longer,
           kind IN ('GMW_Lengthening', 'GMW_Shortening') AS is_resized, kind = 'GMW_Positions' AS is_positions,
           CASE WHEN is_resized THEN well_head_protector END AS well_head_protector,
           CASE WHEN is_positions THEN coalesce(well_stability, 'nee') END AS well_stability,
           CASE WHEN is_positions THEN coalesce(ground_level_stable, 'instabiel') END AS ground_level_stable,
           CASE WHEN kind LIKE 'GMW_Positions%' THEN ground_level_position END AS ground_position,
           CASE WHEN kind LIKE 'GMW_Positions%' THEN ground_level_positioning_method END AS ground_method,
           CASE WHEN is_status THEN tube_status END AS tube_status,
           CASE WHEN NOT is_status THEN tube_top_position END AS tube_top_position,
           CASE WHEN NOT is_status THEN tube_top_positioning_method END AS tube_top_positioning_method,
           CASE WHEN is_resized THEN plain_tube_part_length END AS plain_tube_part_length,
           CASE WHEN is_longer THEN coalesce(variable_diameter, 'ja') END AS variable_diameter,
           CASE WHEN is_longer THEN tube_top_diameter END AS tube_top_diameter,
           CASE WHEN is_longer THEN tube_material END AS tube_material,
           CASE WHEN is_longer THEN glue END AS glue
    FROM change_log
    WHERE event_date IS NOT NULL AND kind IN ('GMW_Lengthening', 'GMW_Shortening', 'GMW_Positions',
                                              'GMW_PositionsMeasuring', 'GMW_TubeStatus')
)
SELECT bro_id, kind, event_date, first(well_head_protector ORDER BY change_id) AS well_head_protector,
       first(well_stability ORDER BY change_id) AS well_stability,
       first(ground_level_stable ORDER BY change_id) AS ground_level_stable,
       first(ground_position ORDER BY change_id) AS ground_level_position,
       first(ground_method ORDER BY change_id) AS ground_level_positioning_method,
       list(struct_pack(tube_number, tube_status) ORDER BY tube_number, change_id) AS monitoring_tubes,
       list(struct_pack(tube_top_diameter, tube_top_position, tube_top_positioning_method)
            ORDER BY tube_number, change_id) AS tube_tops,
       list(struct_pack(tube_material, glue, variable_diameter, plain_tube_part_length)
            ORDER BY tube_number, change_id) AS tube_bodies
FROM masked
GROUP BY bro_id, kind, event_date
HAVING bool_and(tube_number IS NOT NULL
                AND if(is_status, tube_status, tube_top_position || tube_top_positioning_method) IS NOT NULL
                AND (NOT is_resized OR plain_tube_part_length IS NOT NULL))
   AND (kind <> 'GMW_Positions' OR ground_level_position || ground_level_positioning_method IS NOT NULL)
