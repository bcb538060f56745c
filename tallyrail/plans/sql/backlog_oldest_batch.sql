SELECT id, event_id, event_type, payload, kafka_topic, partition_id, kafka_offset
FROM raw_events
QUALIFY processing_status = 'NEW' AND row_number() OVER (PARTITION BY processing_status ORDER BY id) <= 100
