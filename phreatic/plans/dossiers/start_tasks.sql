-- The logged start registrations, with the object that each was made for.
-- uses: parsed_tasks
SELECT uuid, created_at, bro_id AS task_bro_id, doc ->> 'objectIdAccountableParty' AS object_id_accountable_party
FROM parsed_tasks
WHERE registration_type = 'GLD_StartRegistration' AND json_type(doc, 'objectIdAccountableParty') = 'VARCHAR'
