-- The top-level keys of the documents per registration type, with their JSON types.
-- uses: parsed_tasks
SELECT registration_type, member.key AS document_key,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(member.type) END AS json_type,
       count(DISTINCT uuid) AS task_count, type_total
FROM (SELECT *, count(*) OVER (PARTITION BY registration_type) AS type_total FROM parsed_tasks), json_each(doc) member
WHERE registration_type IS NOT NULL GROUP BY ALL
