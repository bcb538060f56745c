SELECT entity, record_id, kafka_topic, message_key, event_type, event_timestamp
FROM ${core_messages} JOIN ${entity_marks} USING (entity)
ANTI JOIN ${stage_records} USING (entity, record_id)
ANTI JOIN (SELECT * FROM ${decoded_events} WHERE well_formed) USING (entity, record_id)
ANTI JOIN (SELECT * FROM ${decoded_messages} WHERE well_formed) USING (entity, record_id)
WHERE record_id <= mark
