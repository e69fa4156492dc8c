-- Pauses in sensor series of more than three times their usual interval.
-- uses: typed_readings
WITH steps AS (
    SELECT series_id, lag(instant) OVER (PARTITION BY series_id ORDER BY instant) AS gap_start,
           instant AS gap_end, date_diff('second', gap_start, gap_end) AS gap_seconds
    FROM (SELECT DISTINCT series_id, instant FROM typed_readings JOIN level_series USING (series_id)
          WHERE observation_type = 911 AND instant IS NOT NULL AND level IS NOT NULL)
), usual AS (
    SELECT series_id, gap_seconds AS usual_seconds FROM steps WHERE gap_seconds IS NOT NULL
    GROUP BY series_id, gap_seconds
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY count(*) DESC, gap_seconds) = 1
)
SELECT *, gap_seconds // usual_seconds - 1 AS missed
FROM steps JOIN usual USING (series_id) WHERE gap_seconds > 3 * usual_seconds
