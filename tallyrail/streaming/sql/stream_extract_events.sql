SELECT kafka_topic, record_id AS event_id, message_key, event_type, event_timestamp
FROM ${core_messages} JOIN ${entity_marks} USING (entity)
WHERE record_id > mark
