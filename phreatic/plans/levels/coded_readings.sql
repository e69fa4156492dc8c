-- Each reading with a readable time, with its local time, quality status and censor reason.
-- uses: typed_readings
SELECT reading_id, series_id, level,
       strftime(clock, '%Y-%m-%dT%H:%M:%S') || printf('+%02d:00', date_diff('hour', instant, clock)) AS local_time,
       CASE WHEN flag < 2 THEN 'goedgekeurd' WHEN flag < 5 THEN 'onbeslist' WHEN flag < 8 THEN 'afgekeurd'
            WHEN flag < 100 OR flag IS NULL THEN 'nogNietBeoordeeld' WHEN flag < 200 THEN 'onbekend'
            ELSE 'Invalid value' END AS status,
       CASE WHEN level IS NOT NULL THEN NULL
            WHEN status = 'afgekeurd' AND detection_limit = '>' THEN 'groterDanLimietwaarde'
            WHEN status = 'afgekeurd' AND detection_limit = '<' THEN 'kleinerDanLimietwaarde'
            ELSE 'onbekend' END AS reason
FROM (SELECT *, timezone('Europe/Amsterdam', timezone('UTC', instant)) AS clock FROM typed_readings)
WHERE instant IS NOT NULL
