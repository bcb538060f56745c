SELECT id, entity, record_id, if(holder_id IS NULL, 'incomplete', 'held') AS problem, holder_id
FROM ${assessed_backlog} WHERE content_ok AND NOT applies
