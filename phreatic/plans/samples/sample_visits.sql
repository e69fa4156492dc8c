-- The first field row of each sample.
SELECT DISTINCT ON (sample_id) * FROM sample_rows
WHERE source_file = 'field' AND sample_id IS NOT NULL ORDER BY row_no
