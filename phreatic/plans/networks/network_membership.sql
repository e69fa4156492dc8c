-- The periods during which each measuring point stood for a tube.
WITH dated AS (
    SELECT *, TRY_CAST((event_date || '-01-01')[:10] AS DATE) AS valid_from FROM change_log
    WHERE regexp_full_match(event_date, '\d{4}(-\d\d){0,2}') AND valid_from IS NOT NULL
), closures AS (
    SELECT bro_id, min(valid_from) AS closed FROM dated WHERE kind = 'GMN_Closure' GROUP BY bro_id
)
SELECT bro_id AS network_id, measuring_point_code, valid_from,
       least(closed, lead(valid_from) OVER (PARTITION BY bro_id, measuring_point_code
                                            ORDER BY valid_from, change_id)) AS valid_to,
       gmw_bro_id, tube_number
FROM dated LEFT JOIN closures USING (bro_id)
WHERE measuring_point_code IS NOT NULL
  AND kind IN ('GMN_Startregistration', 'GMN_MeasuringPoint', 'GMN_TubeReference', 'GMN_MeasuringPointEndDate')
QUALIFY kind <> 'GMN_MeasuringPointEndDate' AND coalesce(valid_to > valid_from, true)
