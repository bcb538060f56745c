SELECT entity, record_id, party_id, amount, currency, status, event_timestamp, kafka_topic, partition_id, kafka_offset
FROM ${last_messages}
