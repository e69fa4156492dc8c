-- Each hand reading with the nearest sensor reading within twelve hours.
-- uses: typed_readings
WITH usable AS (
    SELECT DISTINCT reading_id, location_code, observation_type, time, epoch(instant)::BIGINT AS t, level
    FROM typed_readings JOIN level_series USING (series_id) WHERE instant IS NOT NULL AND level IS NOT NULL
)
SELECT h.reading_id, h.location_code, h.time, h.level AS hand_level, s.reading_id AS sensor_reading_id,
       s.level AS sensor_level, s.t - h.t AS seconds_apart, s.level - h.level AS difference
FROM (FROM usable WHERE observation_type = 28) h
LEFT JOIN (FROM usable WHERE observation_type = 911) s
       ON s.location_code = h.location_code AND s.t BETWEEN h.t - 43200 AND h.t + 43200
QUALIFY row_number() OVER (PARTITION BY h.reading_id ORDER BY abs(s.t - h.t), s.t, s.reading_id DESC) = 1
