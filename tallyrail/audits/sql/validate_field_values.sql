SELECT id, fault.field_name, entity, fault.problem
FROM (
    SELECT id, entity, unnest(faults) AS fault
    FROM ${decoded_events} WHERE processing_status = 'NEW' AND data_json IS NOT NULL
)
