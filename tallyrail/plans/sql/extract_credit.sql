SELECT record_id AS credit_id, kafka_topic, message_key, event_type, message_value
FROM ${core_messages} JOIN ${entity_marks} USING (entity)
WHERE entity = 'credit' AND record_id > mark
