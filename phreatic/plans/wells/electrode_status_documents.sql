-- The complete electrode status events, one per well and date.
SELECT bro_id, event_date, list(electrode ORDER BY electrode.electrode_number, change_id) AS electrodes
FROM change_log WHERE kind = 'GMW_ElectrodeStatus' AND event_date IS NOT NULL
GROUP BY bro_id, event_date
HAVING bool_and(electrode.electrode_number || electrode.electrode_packing_material || electrode.electrode_status
                IS NOT NULL)
