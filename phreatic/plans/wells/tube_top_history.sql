-- The periods during which each tube's top stood at each height.
-- uses: dated_well_changes
WITH daily AS (
    SELECT bro_id, tube_number, event_day AS valid_from, arg_max(tube_top_position, change_id) AS top
    FROM dated_well_changes WHERE tube_number IS NOT NULL AND tube_top_position IS NOT NULL GROUP BY ALL
), starts AS (
    FROM daily QUALIFY top IS DISTINCT FROM lag(top) OVER (PARTITION BY bro_id, tube_number ORDER BY valid_from)
)
SELECT bro_id, tube_number, valid_from, lead(valid_from) OVER w AS valid_to, top AS tube_top_position,
       top - lag(top) OVER w AS shift
FROM starts WINDOW w AS (PARTITION BY bro_id, tube_number ORDER BY valid_from)
