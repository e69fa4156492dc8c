-- Every worklist row with the items of its list text, or null if it has none or a malformed one.
SELECT *, CASE WHEN regexp_full_match(regexp_replace(cell, $$'[^'"\\]*'|"[^'"\\]*"$$, '""', 'g'),
                                      ' *\[ *(""( *, *"")*)? *\] *')
               THEN regexp_extract_all(cell, $$['"]([^'"]*)['"]$$, 1) END AS items
FROM (SELECT *, if(sheet = 'start', groundwater_monitoring_nets, bro_ids) AS cell FROM worklists)
