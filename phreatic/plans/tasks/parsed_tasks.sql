-- Every task with its metadata and document as JSON objects, and the pair count noted in the document.
SELECT *, CASE WHEN regexp_full_match(doc ->> 'timeValuePairsCount', '-?\d+(\.0+)?')
               THEN CAST(doc ->> 'timeValuePairsCount' AS BIGINT) ELSE 0 END AS pair_count
FROM (
    SELECT *, if(json_type(TRY_CAST(metadata AS JSON)) = 'OBJECT', metadata, '{}')::JSON AS meta,
           if(json_type(TRY_CAST(sourcedocument_data AS JSON)) = 'OBJECT', sourcedocument_data, '{}')::JSON AS doc
    FROM upload_tasks
)
