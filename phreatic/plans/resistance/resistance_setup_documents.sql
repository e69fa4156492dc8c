-- The complete electrode-pair configurations per dossier, and the complete instruments.
WITH pairs AS (
    SELECT change_id, bro_id, kind, unnest(configuration),
           row_number() OVER (ORDER BY configuration.measurement_configuration_id, change_id) AS n
    FROM change_log WHERE kind = 'FRD_GemConfiguration'
), instruments AS (
    SELECT change_id, bro_id, kind, unnest(instrument) FROM change_log WHERE kind = 'FRD_EmmInstrument'
)
SELECT min(change_id) AS change_id, bro_id, kind AS document_type,
       list(measurement_configuration_id ORDER BY n) AS measurement_configuration_ids,
       list({'cable_number': measurement_e1_cable_number, 'electrode_number': measurement_e1_electrode_number}
            ORDER BY n) AS measurement_e1,
       list({'cable_number': measurement_e2_cable_number, 'electrode_number': measurement_e2_electrode_number}
            ORDER BY n) AS measurement_e2,
       list({'cable_number': current_e1_cable_number, 'electrode_number': current_e1_electrode_number}
            ORDER BY n) AS current_e1,
       list({'cable_number': current_e2_cable_number, 'electrode_number': current_e2_electrode_number}
            ORDER BY n) AS current_e2
FROM pairs GROUP BY bro_id, kind
HAVING bool_and(measurement_configuration_id
                || measurement_e1_cable_number || measurement_e1_electrode_number
                || measurement_e2_cable_number || measurement_e2_electrode_number
                || current_e1_cable_number || current_e1_electrode_number
                || current_e2_cable_number || current_e2_electrode_number IS NOT NULL)
UNION ALL BY NAME
SELECT change_id, bro_id, kind AS document_type, instrument_configuration_id,
       {'transmitter_coil': relative_position_transmitter_coil,
        'primary_receiver_coil': relative_position_primary_receiver_coil,
        'secondary_receiver_coil': relative_position_secondary_receiver_coil} AS relative_position,
       secondary_receiver_coil_available, coil_frequency_known, coil_frequency, instrument_length
FROM instruments
WHERE instrument_configuration_id || relative_position_transmitter_coil || relative_position_primary_receiver_coil
      || secondary_receiver_coil_available || coil_frequency_known || instrument_length IS NOT NULL
