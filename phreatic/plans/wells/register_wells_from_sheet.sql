-- The complete wells of the worksheet, with their tubes.
-- uses: sheet_tubes
WITH grouped AS (
    SELECT putnaam, list(t ORDER BY row_no) AS ts FROM sheet_tubes t GROUP BY putnaam HAVING bool_and(valid)
)
SELECT putnaam AS object_id_accountable_party, putnaam AS request_reference, left(putnaam, -1) AS nitg_code,
       {'delivery_context': kader_aanlevering, 'construction_standard': kwaliteitsnorminrichting,
        'initial_function': initiele_functie, 'well_head_protector': beschermconstructie} AS construction,
       {'ground_level_stable': maaiveld_stabiel, 'ground_level_position': maaiveldpositie,
        'ground_level_positioning_method': method_maaiveldpositiebepaling} AS ground_level,
       putstabiliteit AS well_stability,
       {'owner': '00000042', 'maintenance_responsible_party': NULL::VARCHAR} AS parties,
       coalesce(inrichtingsdatum, '') AS well_construction_date,
       if(x_coordinaat <> 0 AND y_coordinaat <> 0, x_coordinaat || ' ' || y_coordinaat, '') AS delivered_location,
       method_coordinatenbepaling AS horizontal_positioning_method,
       {'local_vertical_reference_point': 'NAP', 'datum_offset': 0::DOUBLE, 'vertical_datum': 'NAP'} AS datum,
       len(ts) AS number_of_monitoring_tubes,
       [{'tube_number': t.tube_number, 'tube_type': t.tube_type, 'tube_status': t.tube_status,
         'number_of_geo_ohm_cables': t.number_of_geo_ohm_cables} FOR t IN ts] AS monitoring_tubes,
       [{'tube_top_diameter': t.tube_top_diameter, 'tube_top_position': t.tube_top_position,
         'tube_top_positioning_method': t.tube_top_positioning_method} FOR t IN ts] AS tube_tops,
       [{'tube_material': t.tube_material, 'glue': t.glue, 'variable_diameter': t.variable_diameter,
         'plain_tube_part_length': t.plain_tube_part_length} FOR t IN ts] AS tube_bodies,
       [{'screen_length': t.screen_length, 'sock_material': t.sock_material,
         'tube_packing_material': t.tube_packing_material} FOR t IN ts] AS tube_screens,
       [{'artesian_well_cap_present': t.artesian_well_cap_present,
         'sediment_sump_present': t.sediment_sump_present,
         'sediment_sump_length': t.sediment_sump_length} FOR t IN ts] AS tube_ends
FROM (SELECT DISTINCT ON (putnaam) * FROM construction_sheet ORDER BY row_no) JOIN grouped USING (putnaam)
WHERE kader_aanlevering || kwaliteitsnorminrichting || initiele_functie || beschermconstructie
      || maaiveld_stabiel || method_maaiveldpositiebepaling || method_coordinatenbepaling IS NOT NULL
