SELECT id,
    CASE WHEN coalesce(event_id, '') = '' OR coalesce(event_type, '') = '' THEN 'header'
         WHEN entity IS NULL THEN 'type'
         WHEN data_json IS NULL THEN 'payload'
         WHEN missing IS NOT NULL THEN 'missing'
         WHEN faults IS NOT NULL THEN 'value'
         ELSE 'position' END AS reason,
    event_id, event_type, payload, kafka_topic, partition_id, kafka_offset
FROM ${decoded_events} WHERE processing_status = 'NEW' AND NOT well_formed
