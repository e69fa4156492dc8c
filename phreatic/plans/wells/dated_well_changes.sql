-- The changes of wells that have a full date.
SELECT *, TRY_CAST(event_date AS DATE) AS event_day FROM change_log
WHERE starts_with(kind, 'GMW_') AND regexp_full_match(event_date, '\d{4}-\d\d-\d\d') AND event_day IS NOT NULL
