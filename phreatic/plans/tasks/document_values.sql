-- Additions and constructions taken apart: one row per field and list item, with its fault if it has one.
-- In a rule, ? marks a field that may be absent or null, ! one that may be null, = one that may be absent.
-- uses: parsed_tasks
WITH RECURSIVE declared (holder, kind, names) AS (VALUES
    ('GLD_Addition', 'text', 'date? observation_id? observation_process_id? measurement_timeseries_id?
        validation_status? investigator_kvk observation_type evaluation_procedure measurement_instrument_type
        process_reference air_pressure_compensation_type? begin_position end_position result_time?'),
    ('GLD_Addition', '[pair', 'time_value_pairs'),
    ('pair', 'text', 'time status_quality_control= censor_reason?'),
    ('pair', 'number', 'value? censoring_limitvalue?'),
    ('GMW_Construction', 'text', 'object_id_accountable_party date_to_be_corrected? nitg_code delivery_context
        construction_standard initial_function ground_level_stable well_stability? owner?
        maintenance_responsible_party? well_head_protector well_construction_date delivered_location
        horizontal_positioning_method local_vertical_reference_point vertical_datum
        ground_level_positioning_method'),
    ('GMW_Construction', 'number', 'offset ground_level_position?'),
    ('GMW_Construction', 'whole', 'number_of_monitoring_tubes'),
    ('GMW_Construction', '[tube', 'monitoring_tubes'),
    ('tube', 'text', 'tube_type artesian_well_cap_present sediment_sump_present variable_diameter? tube_status
        tube_top_positioning_method tube_packing_material tube_material glue screen_protection? sock_material'),
    ('tube', 'number', 'tube_top_position screen_length plain_tube_part_length sediment_sump_length?'),
    ('tube', 'whole', 'tube_number number_of_geo_ohm_cables= tube_top_diameter?'),
    ('tube', '[cable', 'geo_ohm_cables?'),
    ('cable', 'whole', 'cable_number'),
    ('cable', '[electrode', 'electrodes!'),
    ('electrode', 'text', 'electrode_packing_material electrode_status'),
    ('electrode', 'whole', 'electrode_number'),
    ('electrode', 'number', 'electrode_position!')
), rules AS (
    SELECT holder, kind, rtrim(rule, '?!=') AS name, rule[-1] AS mark,
           list_reduce(string_split(name, '_'), lambda done, word: done || upper(word[1]) || word[2:]) AS camel
    FROM (SELECT *, unnest(regexp_split_to_array(names, '\s+')) AS rule FROM declared)
), tree (uuid, registration_type, path, kind, mark, v) AS (
    SELECT uuid, registration_type, '', registration_type, '', doc FROM parsed_tasks
    WHERE registration_type IN ('GLD_Addition', 'GMW_Construction')
    UNION ALL (
        SELECT uuid, registration_type, path || '.' || name, r.kind, r.mark,
               coalesce(json_extract(v, camel), json_extract(v, name))
        FROM tree JOIN rules r ON r.holder = tree.kind WHERE json_type(v) = 'OBJECT'
        UNION ALL
        SELECT uuid, registration_type, path || '.' || (generate_subscripts(json_extract(v, '$[*]'), 1) - 1),
               kind[2:], 'item', unnest(json_extract(v, '$[*]'))
        FROM tree WHERE kind[1] = '['
    )
)
SELECT uuid, registration_type, path[2:] AS path, v,
       CASE WHEN mark = 'item' THEN if(json_type(v) = 'OBJECT', NULL, 'type')
            WHEN v IS NULL THEN if(mark IN ('?', '='), NULL, 'missing')
            WHEN json_type(v) = 'NULL' THEN if(mark IN ('?', '!'), NULL, 'null')
            WHEN NOT CASE kind
                WHEN 'text' THEN json_type(v) = 'VARCHAR'
                WHEN 'number' THEN json_type(v) = 'DOUBLE' OR regexp_full_match(v ->> '$', '-?\d+(\.\d+)?')
                WHEN 'whole' THEN regexp_full_match(v ->> '$', '-?\d+(\.0+)?')
                ELSE json_type(v) = 'ARRAY' END THEN 'type' END AS code
FROM tree WHERE tree.path <> ''
