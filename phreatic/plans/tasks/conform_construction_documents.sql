-- The sound constructions in typed form.
-- uses: sound_objects
WITH gathered AS (
    SELECT uuid, any_value(f) FILTER (len(place) = 0) AS w,
           coalesce(list(f ORDER BY place) FILTER (len(place) = 1), []) AS ts,
           coalesce(list(f ORDER BY place) FILTER (len(place) = 2), []) AS cs,
           coalesce(list(f ORDER BY place) FILTER (len(place) = 3), []) AS es
    FROM sound_objects WHERE registration_type = 'GMW_Construction' GROUP BY uuid
)
SELECT uuid, w['object_id_accountable_party'] AS object_id_accountable_party, w['nitg_code'] AS nitg_code,
       {'delivery_context': w['delivery_context'], 'construction_standard': w['construction_standard'],
        'initial_function': w['initial_function'], 'well_head_protector': w['well_head_protector']} AS construction,
       {'ground_level_stable': w['ground_level_stable'], 'ground_level_position': w['ground_level_position']::DOUBLE,
        'ground_level_positioning_method': w['ground_level_positioning_method']} AS ground_level,
       w['well_stability'] AS well_stability,
       {'owner': w['owner'], 'maintenance_responsible_party': w['maintenance_responsible_party']} AS parties,
       w['well_construction_date'] AS well_construction_date, w['delivered_location'] AS delivered_location,
       w['horizontal_positioning_method'] AS horizontal_positioning_method,
       {'local_vertical_reference_point': w['local_vertical_reference_point'], 'datum_offset': w['offset']::DOUBLE,
        'vertical_datum': w['vertical_datum']} AS datum,
       w['date_to_be_corrected'] AS date_to_be_corrected,
       w['number_of_monitoring_tubes']::BIGINT AS number_of_monitoring_tubes,
       [{'tube_number': t['tube_number']::BIGINT, 'tube_type': t['tube_type'], 'tube_status': t['tube_status'],
         'number_of_geo_ohm_cables': coalesce(t['number_of_geo_ohm_cables']::BIGINT, 0),
         'cable_count': t['geo_ohm_cables']::BIGINT} FOR t IN ts] AS monitoring_tubes,
       [{'tube_top_diameter': t['tube_top_diameter']::BIGINT, 'tube_top_position': t['tube_top_position']::DOUBLE,
         'tube_top_positioning_method': t['tube_top_positioning_method']} FOR t IN ts] AS tube_tops,
       [{'tube_material': t['tube_material'], 'glue': t['glue'], 'variable_diameter': t['variable_diameter'],
         'plain_tube_part_length': t['plain_tube_part_length']::DOUBLE} FOR t IN ts] AS tube_bodies,
       [{'screen_length': t['screen_length']::DOUBLE, 'screen_protection': t['screen_protection'],
         'sock_material': t['sock_material'], 'tube_packing_material': t['tube_packing_material']}
        FOR t IN ts] AS tube_screens,
       [{'artesian_well_cap_present': t['artesian_well_cap_present'],
         'sediment_sump_present': t['sediment_sump_present'],
         'sediment_sump_length': t['sediment_sump_length']::DOUBLE} FOR t IN ts] AS tube_ends,
       [{'cable_number': c['cable_number']::BIGINT, 'electrode_count': c['electrodes']::BIGINT} FOR c IN cs]
           AS geo_ohm_cables,
       [{'electrode_number': e['electrode_number']::BIGINT,
         'electrode_packing_material': e['electrode_packing_material'], 'electrode_status': e['electrode_status'],
         'electrode_position': e['electrode_position']::DOUBLE} FOR e IN es] AS electrodes
FROM gathered
