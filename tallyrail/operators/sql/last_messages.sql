-- Each record's last well-formed message in log order.
SELECT * FROM ${decoded_messages}
WHERE well_formed
QUALIFY row_number() OVER (
    PARTITION BY entity, record_id
    ORDER BY published_at DESC, kafka_topic DESC, partition_id DESC, kafka_offset DESC) = 1
