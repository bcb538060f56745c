SELECT entity, record_id, status, event_timestamp, amount, kafka_topic, partition_id, kafka_offset
FROM ${decoded_messages}
WHERE well_formed
QUALIFY row_number() OVER (
    PARTITION BY entity, record_id, status, event_timestamp
    ORDER BY published_at, kafka_topic, partition_id, kafka_offset) = 1
