-- The complete single-row well events, each with only the fields of its kind.
WITH dated AS (SELECT *, kind AS registration_type FROM change_log WHERE event_date IS NOT NULL)
SELECT change_id, bro_id, registration_type, event_date,
       CASE kind WHEN 'GMW_GroundLevel' THEN coalesce(well_stability, 'stabielNAP') END AS well_stability,
       CASE kind WHEN 'GMW_GroundLevel' THEN coalesce(ground_level_stable, 'nee') END AS ground_level_stable,
       ground_level_position, ground_level_positioning_method
FROM dated
WHERE kind IN ('GMW_GroundLevel', 'GMW_GroundLevelMeasuring', 'GMW_Shift')
  AND ground_level_position || ground_level_positioning_method IS NOT NULL
UNION ALL BY NAME
SELECT change_id, bro_id, registration_type, event_date, tube_number, tube_top_position,
       tube_top_positioning_method, inserted_part_length, inserted_part_diameter, inserted_part_material
FROM dated
WHERE kind = 'GMW_Insertion'
  AND tube_top_positioning_method || tube_number || tube_top_position || inserted_part_length
      || inserted_part_diameter || inserted_part_material IS NOT NULL
UNION ALL BY NAME
SELECT change_id, bro_id, registration_type, event_date, maintenance_responsible_party
FROM dated WHERE kind = 'GMW_Maintainer' AND maintenance_responsible_party IS NOT NULL
UNION ALL BY NAME
SELECT change_id, bro_id, registration_type, event_date, owner
FROM dated WHERE kind = 'GMW_Owner' AND owner IS NOT NULL
UNION ALL BY NAME
SELECT change_id, bro_id, registration_type, event_date, well_head_protector
FROM dated WHERE kind = 'GMW_WellHeadProtector' AND well_head_protector IS NOT NULL
UNION ALL BY NAME
SELECT change_id, bro_id, registration_type, event_date FROM dated WHERE kind = 'GMW_Removal'
