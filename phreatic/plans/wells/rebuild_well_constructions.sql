-- The complete registered wells, with their tubes, cables and electrodes.
-- uses: standing_wells
WITH chained AS (
    SELECT *, coalesce(geo_ohm_cables, []) AS cables,
           flatten([coalesce(c.electrodes, []) FOR c IN coalesce(geo_ohm_cables, [])]) AS parts
    FROM tubes
), grouped AS (
    SELECT gmw_bro_id AS bro_id,
           bool_and(tube_number || tube_type || artesian_well_cap_present || sediment_sump_present || tube_status
                    || tube_top_position || tube_top_positioning_method || tube_packing_material || tube_material
                    || glue || screen_length || sock_material || plain_tube_part_length IS NOT NULL
                    AND len([c FOR c IN cables IF c.cable_number IS NULL]) = 0
                    AND len([e FOR e IN parts IF e.electrode_number || e.electrode_packing_material
                                                 || e.electrode_status IS NULL]) = 0) AS complete,
           list(struct_pack(tube_number, tube_type, tube_status,
                            number_of_geo_ohm_cables := coalesce(number_of_geo_ohm_cables, 0),
                            cable_count := nullif(len(cables), 0)) ORDER BY tube_number, uuid) AS numbers,
           list(struct_pack(tube_top_diameter, tube_top_position, tube_top_positioning_method)
                ORDER BY tube_number, uuid) AS tops,
           list(struct_pack(tube_material, glue, variable_diameter, plain_tube_part_length)
                ORDER BY tube_number, uuid) AS bodies,
           list(struct_pack(screen_length, screen_protection, sock_material, tube_packing_material)
                ORDER BY tube_number, uuid) AS screens,
           list(struct_pack(artesian_well_cap_present, sediment_sump_present, sediment_sump_length)
                ORDER BY tube_number, uuid) AS ends,
           flatten(list(cables ORDER BY tube_number, uuid)) AS all_cables,
           flatten(list(parts ORDER BY tube_number, uuid)) AS all_parts
    FROM chained GROUP BY gmw_bro_id
)
SELECT bro_id, bro_id AS object_id_accountable_party, nitg_code,
       struct_pack(delivery_context, construction_standard, initial_function, well_head_protector) AS construction,
       struct_pack(ground_level_stable, ground_level_position, ground_level_positioning_method) AS ground_level,
       well_stability, struct_pack(owner, maintenance_responsible_party) AS parties,
       well_construction_date, delivered_location, horizontal_positioning_method,
       struct_pack(local_vertical_reference_point, datum_offset, vertical_datum) AS datum,
       coalesce(len(numbers), 0) AS number_of_monitoring_tubes, coalesce(numbers, []) AS monitoring_tubes,
       coalesce(tops, []) AS tube_tops, coalesce(bodies, []) AS tube_bodies,
       coalesce(screens, []) AS tube_screens, coalesce(ends, []) AS tube_ends,
       [{'cable_number': c.cable_number, 'electrode_count': coalesce(len(c.electrodes), 0)}
        FOR c IN coalesce(all_cables, [])] AS geo_ohm_cables,
       coalesce(all_parts, []) AS electrodes
FROM standing_wells LEFT JOIN grouped USING (bro_id)
WHERE complete IS NOT false
  AND nitg_code || delivery_context || construction_standard || initial_function || ground_level_stable
      || well_head_protector || well_construction_date || delivered_location || horizontal_positioning_method
      || local_vertical_reference_point || datum_offset || vertical_datum || ground_level_positioning_method
      IS NOT NULL
