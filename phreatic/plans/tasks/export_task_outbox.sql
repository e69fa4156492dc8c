-- The payload of each task that has a valid envelope.
-- uses: task_metadata, validate_task_envelopes
SELECT uuid, bro_domain, project_number, registration_type, request_type, label ->> '$' AS request_reference,
       party ->> '$' AS delivery_accountable_party, target ->> '$' AS bro_id, regime ->> '$' AS quality_regime,
       reason ->> '$' AS correction_reason,
       to_json(struct_pack(bro_domain, project_number, registration_type, request_type, sourcedocument_data := doc,
                           metadata := {'requestReference': label, 'deliveryAccountableParty': party,
                                        'broId': target, 'qualityRegime': regime, 'correctionReason': reason})
       )::VARCHAR AS payload
FROM task_metadata ANTI JOIN validate_task_envelopes USING (uuid)
