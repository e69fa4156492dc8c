-- Stretches of a series with no procedure or with several, and the readings in them.
-- uses: procedure_intervals, typed_readings
WITH reached AS (
    SELECT series_id, procedure_no, valid_from::TIMESTAMP AS opens, valid_to::TIMESTAMP AS closes,
           max(valid_to) OVER (PARTITION BY series_id ORDER BY valid_from, valid_to, procedure_no
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)::TIMESTAMP AS reach
    FROM procedure_intervals WHERE valid_from <= valid_to
), stretches AS (
    SELECT series_id, procedure_no, 'overlap' AS finding, opens AS a, least(reach, closes) AS b
    FROM reached WHERE opens <= reach
    UNION ALL
    SELECT series_id, procedure_no, 'gap', reach + INTERVAL 1 SECOND, opens - INTERVAL 1 SECOND
    FROM reached WHERE opens > reach + INTERVAL 1 SECOND
)
SELECT s.series_id, procedure_no, finding, strftime(a, '%Y-%m-%dT%H:%M:%SZ') AS from_time,
       strftime(b, '%Y-%m-%dT%H:%M:%SZ') AS to_time, count(DISTINCT reading_id) AS reading_count
FROM stretches s LEFT JOIN typed_readings r ON r.series_id = s.series_id AND r.instant BETWEEN a AND b
GROUP BY ALL
