SELECT record_id AS event_id, event_type, amount, currency, kafka_topic, partition_id, kafka_offset,
    received_at AS created_at
FROM ${decoded_events}
WHERE well_formed AND entity = 'payments'
QUALIFY id = min(id) OVER (PARTITION BY record_id)
