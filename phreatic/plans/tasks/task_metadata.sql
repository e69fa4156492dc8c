-- The five metadata values of each task as JSON, read in either spelling.
-- uses: parsed_tasks
SELECT *, coalesce(meta -> 'requestReference', meta -> 'request_reference') AS label,
       coalesce(meta -> 'deliveryAccountableParty', meta -> 'delivery_accountable_party') AS party,
       coalesce(meta -> 'broId', meta -> 'bro_id') AS target,
       coalesce(meta -> 'qualityRegime', meta -> 'quality_regime') AS regime,
       coalesce(meta -> 'correctionReason', meta -> 'correction_reason') AS reason
FROM parsed_tasks
