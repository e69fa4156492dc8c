-- The complete networks, with their measuring points.
SELECT bro_id AS network_id, unnest(head), start_date_monitoring, measuring_points
FROM (
    SELECT bro_id, first(network ORDER BY change_id) AS head,
           first(event_date ORDER BY change_id) AS start_date_monitoring,
           list(struct_pack(measuring_point_code, bro_id := gmw_bro_id, tube_number)
                ORDER BY measuring_point_code, change_id) AS measuring_points
    FROM change_log WHERE kind = 'GMN_Startregistration'
    GROUP BY bro_id HAVING bool_and(measuring_point_code || gmw_bro_id || tube_number IS NOT NULL)
)
WHERE head.object_id_accountable_party || head.name || head.delivery_context || head.monitoring_purpose
      || head.groundwater_aspect || start_date_monitoring IS NOT NULL
