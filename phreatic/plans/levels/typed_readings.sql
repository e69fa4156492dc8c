-- Every reading with its instant and its level, each null where the text is malformed.
SELECT *,
       CASE WHEN regexp_full_match(time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(time, '%Y-%m-%dT%H:%M:%SZ') END AS instant,
       CASE WHEN regexp_full_match(value, '-?\d+(\.\d+)?') THEN CAST(value AS DOUBLE) END AS level,
       validation_code IS NOT DISTINCT FROM 'V' AS marked,
       coalesce(flag BETWEEN 5 AND 7, false) AS rejected
FROM readings
