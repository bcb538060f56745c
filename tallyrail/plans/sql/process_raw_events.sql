SELECT id, processing_status, processed_at, error_message
FROM raw_events WHERE processing_status IS DISTINCT FROM 'NEW'
UNION ALL
SELECT id, if(applies, 'PROCESSED', 'ERROR'), TIMESTAMPTZ '2026-01-01 00:00:00+00',
    left(CASE WHEN envelope_error IS NOT NULL THEN envelope_error
              WHEN faults IS NOT NULL THEN 'Invalid value for ' || faults[1].field_name
              WHEN kafka_topic IS NULL THEN 'Invalid value for kafka_topic'
              WHEN partition_id IS NULL THEN 'Invalid value for partition_id'
              WHEN kafka_offset IS NULL THEN 'Invalid value for kafka_offset'
              WHEN holder_id IS NOT NULL THEN 'Position already used' END, 2000)
FROM ${assessed_backlog}
