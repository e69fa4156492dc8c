-- Per network and month: its tubes, and how many were measured and delivered.
-- uses: network_membership, dossier_readings
WITH members AS (
    SELECT DISTINCT network_id, month_start, gmw_bro_id, tube_number
    FROM (SELECT *, unnest(generate_series(DATE '2019-01-01', DATE '2025-06-01', INTERVAL 1 MONTH))::DATE
                    AS month_start
          FROM network_membership)
    WHERE gmw_bro_id IS NOT NULL AND tube_number IS NOT NULL
      AND month_start >= valid_from AND coalesce(month_start < valid_to, true)
), measured AS (
    SELECT gmw_bro_id, tube_number, date_trunc('month', instant)::DATE AS month_start, bool_or(marked) AS marked
    FROM dossier_readings JOIN dossiers USING (bro_id) WHERE level IS NOT NULL GROUP BY ALL
)
SELECT network_id, month_start, count(*) AS tube_count, count(marked) AS measured_tubes,
       count(*) FILTER (marked) AS delivered_tubes
FROM members LEFT JOIN measured USING (gmw_bro_id, tube_number, month_start) GROUP BY ALL
