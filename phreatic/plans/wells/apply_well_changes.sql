-- Each well with the latest logged value of its changeable fields.
-- uses: dated_well_changes, standing_wells
WITH timeline AS (
    SELECT *, (event_day, change_id) AS place FROM dated_well_changes SEMI JOIN standing_wells USING (bro_id)
    UNION ALL BY NAME
    SELECT *, ('-infinity'::DATE, 0::BIGINT) AS place FROM standing_wells
)
SELECT bro_id, arg_max(owner, place) AS owner,
       arg_max(maintenance_responsible_party, place) AS maintenance_responsible_party,
       arg_max(well_head_protector, place) AS well_head_protector,
       arg_max(ground_level_position, place) AS ground_level_position,
       min(event_day) FILTER (kind = 'GMW_Removal') AS removed_on, max(event_day) AS last_event_date
FROM timeline GROUP BY bro_id
