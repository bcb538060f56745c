-- The ids are those of a run that reads all messages in one batch.
SELECT kafka_topic, partition_id, kafka_offset,
    (SELECT coalesce(max(id), 0) FROM raw_events)
        + row_number() OVER (ORDER BY published_at, kafka_topic, partition_id, kafka_offset) AS id,
    event_id, event_type, message_value AS payload, 'NEW' AS processing_status
FROM ${decoded_messages} ANTI JOIN raw_events USING (kafka_topic, partition_id, kafka_offset)
WHERE storable
