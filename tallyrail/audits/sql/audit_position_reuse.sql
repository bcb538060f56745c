SELECT id AS raw_id, kafka_topic, partition_id, kafka_offset,
    raw_events.event_id AS raw_event_id, raw_events.event_type AS raw_event_type,
    message.event_id AS message_event_id, message.event_type AS message_event_type
FROM raw_events JOIN ${decoded_messages} AS message USING (kafka_topic, partition_id, kafka_offset)
WHERE storable
    AND (raw_event_id IS DISTINCT FROM message_event_id OR raw_event_type IS DISTINCT FROM message_event_type)
