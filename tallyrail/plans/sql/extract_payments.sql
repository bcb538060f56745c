SELECT record_id AS payment_id, kafka_topic, message_key, event_type, message_value
FROM ${core_messages} JOIN ${entity_marks} USING (entity)
WHERE entity = 'payments' AND record_id > mark
