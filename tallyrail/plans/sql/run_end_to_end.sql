WITH waiting AS (
    SELECT message.* FROM ${decoded_messages} AS message
    ANTI JOIN raw_events USING (kafka_topic, partition_id, kafka_offset)
    LEFT JOIN ${stage_records} AS holder USING (entity, kafka_topic, partition_id, kafka_offset)
    WHERE well_formed AND coalesce(holder.record_id = message.record_id, true)
), states AS (
    SELECT 1 AS layer, * FROM ${upserted_stage}
    UNION ALL BY NAME
    SELECT 2 AS layer, * FROM waiting
    UNION ALL BY NAME
    SELECT 3 AS layer, * FROM ${stageable_core} JOIN ${entity_marks} USING (entity) WHERE record_id > mark
)
SELECT entity, record_id, party_id, amount, currency, status, event_timestamp
FROM states
QUALIFY row_number() OVER (
    PARTITION BY entity, record_id
    ORDER BY layer DESC, published_at DESC, kafka_topic DESC, partition_id DESC, kafka_offset DESC) = 1
