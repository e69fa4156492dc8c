-- Events dated before their well, or before an event entered earlier.
-- uses: dated_well_changes, standing_wells
SELECT change_id, bro_id, kind, event_date,
       CASE WHEN regexp_full_match(well_construction_date, '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(well_construction_date AS DATE)::VARCHAR END AS construction_date,
       max(event_date) OVER (PARTITION BY bro_id ORDER BY change_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_earlier_date,
       coalesce(event_date < construction_date, false) AS before_construction,
       coalesce(event_date < latest_earlier_date, false) AS out_of_order
FROM dated_well_changes LEFT JOIN standing_wells USING (bro_id)
QUALIFY before_construction OR out_of_order
