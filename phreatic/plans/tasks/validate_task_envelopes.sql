-- The faults in each task's envelope and metadata.
-- uses: task_metadata
WITH fields (uuid, field, v, required, codes) AS (
    SELECT uuid, 'bro_domain', to_json(bro_domain), true, 'GMW|GMN|GAR|GLD|FRD' FROM task_metadata
    UNION ALL SELECT uuid, 'project_number', to_json(project_number), true, NULL FROM task_metadata
    UNION ALL SELECT uuid, 'registration_type', to_json(registration_type), true,
        'GMW_(Construction|GroundLevel|GroundLevelMeasuring|Shift|Insertion|Maintainer|Owner|Removal'
        || '|WellHeadProtector|Lengthening|Shortening|Positions|PositionsMeasuring|TubeStatus|ElectrodeStatus)'
        || '|GMN_(Startregistration|MeasuringPoint|MeasuringPointEndDate|TubeReference|Closure)'
        || '|GAR|GLD_(StartRegistration|Addition|Closure)' FROM task_metadata
    UNION ALL SELECT uuid, 'request_type', to_json(request_type), true,
        'registration|replace|insert|move|delete' FROM task_metadata
    UNION ALL SELECT uuid, 'metadata.request_reference', label, true, NULL FROM task_metadata
    UNION ALL SELECT uuid, 'metadata.delivery_accountable_party', party, false, NULL FROM task_metadata
    UNION ALL SELECT uuid, 'metadata.bro_id', target, false, NULL FROM task_metadata
    UNION ALL SELECT uuid, 'metadata.quality_regime', regime, true, 'IMBRO|IMBRO/A' FROM task_metadata
    UNION ALL SELECT uuid, 'metadata.correction_reason', reason, false,
        'eigenCorrectie|bronhouder|kwaliteitsregime|inOnderzoek' FROM task_metadata
)
SELECT uuid, field,
       CASE WHEN (v ->> '$') IS NULL THEN if(required, 'missing', NULL) WHEN json_type(v) <> 'VARCHAR' THEN 'type'
            WHEN NOT regexp_full_match(v ->> '$', codes) THEN 'enum' END AS code
FROM fields WHERE code IS NOT NULL
