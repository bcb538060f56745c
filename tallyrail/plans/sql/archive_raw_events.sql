SELECT id,
    if(processing_status = 'PROCESSED' AND processed_at < TIMESTAMPTZ '2025-10-15 00:00:00+00',
       'archive', 'live') AS kept_in,
    if(kept_in = 'archive', processed_at::DATE, NULL) AS archive_day,
    payload, kafka_topic, partition_id, kafka_offset
FROM raw_events
