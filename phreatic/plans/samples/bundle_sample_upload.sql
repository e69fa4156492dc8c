-- One bulk upload per sampling operator and method. The bundle id is left out.
-- uses: sample_visits
SELECT v.visit.sampling_operator, v.quality_control_method, 'IMBRO' AS quality_regime,
       list_sort(list_distinct(flatten(list(coalesce(v.groundwater_monitoring_nets, []))))) AS monitoring_nets,
       count(DISTINCT sample_id) AS sample_count, count(*) FILTER (r.source_file = 'field') AS field_rows,
       count(*) FILTER (r.source_file = 'lab') AS lab_rows
FROM sample_visits v JOIN sample_rows r USING (sample_id) GROUP BY 1, 2
