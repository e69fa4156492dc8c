-- Each reading typed, with the verdict on it.
-- uses: typed_readings
SELECT DISTINCT reading_id, series_id, instant AS measured_at, level, flag, marked,
       CASE WHEN instant IS NULL THEN 'bad_time'
            WHEN value IS NOT NULL AND value <> 'None' AND level IS NULL THEN 'bad_value'
            WHEN series_id NOT IN (SELECT series_id FROM level_series) THEN 'unknown_series'
            ELSE 'loaded' END AS verdict
FROM typed_readings
