-- One record per registered well.
SELECT DISTINCT ON (bro_id) * FROM wells WHERE bro_id IS NOT NULL ORDER BY uuid
