-- Each tube record with each finding that applies to it.
WITH judged AS (
    SELECT uuid, gmw_bro_id, tube_number, [
        CASE WHEN NOT EXISTS (FROM wells w WHERE w.bro_id = t.gmw_bro_id) THEN 'unknown_well' END,
        CASE WHEN tube_number IS NULL THEN 'no_number' END,
        CASE WHEN EXISTS (FROM tubes o WHERE o.gmw_bro_id = t.gmw_bro_id AND o.tube_number = t.tube_number
                                         AND o.uuid < t.uuid) THEN 'repeated_number' END,
        CASE WHEN coalesce(number_of_geo_ohm_cables, 0) <> coalesce(len(geo_ohm_cables), 0)
             THEN 'cable_count' END,
        CASE WHEN list_min([coalesce(len(c.electrodes), 0) FOR c IN geo_ohm_cables]) = 0 THEN 'empty_cable' END
    ] AS findings
    FROM tubes t
)
SELECT uuid, unnest([f FOR f IN findings IF f IS NOT NULL]) AS finding, gmw_bro_id, tube_number FROM judged
