-- One record per well and tube number.
SELECT DISTINCT ON (gmw_bro_id, tube_number) * FROM tubes ORDER BY uuid
