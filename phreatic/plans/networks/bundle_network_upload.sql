-- One bulk upload per network that has measuring point changes.
SELECT bro_id, 'IMBRO' AS quality_regime, '00000042' AS delivery_accountable_party,
       count(*) FILTER (kind = 'GMN_MeasuringPoint') AS added,
       count(*) FILTER (kind = 'GMN_MeasuringPointEndDate') AS ended,
       count(*) FILTER (kind = 'GMN_TubeReference') AS repointed,
       count(DISTINCT measuring_point_code) AS point_count
FROM change_log WHERE kind IN ('GMN_MeasuringPoint', 'GMN_MeasuringPointEndDate', 'GMN_TubeReference')
GROUP BY bro_id
