WITH gaps AS (
    SELECT kafka_topic, partition_id, kafka_offset + 1 AS gap_start,
        lead(kafka_offset) OVER (PARTITION BY kafka_topic, partition_id ORDER BY kafka_offset) - 1 AS gap_end
    FROM raw_events
    WHERE kafka_topic IS NOT NULL AND partition_id IS NOT NULL AND kafka_offset IS NOT NULL
    QUALIFY gap_end >= gap_start
)
SELECT *, gap_end - gap_start + 1 AS missing_offsets,
    (SELECT count(DISTINCT kafka_offset) FROM topic_messages AS message
     WHERE message.kafka_topic = gaps.kafka_topic AND message.partition_id = gaps.partition_id
       AND kafka_offset BETWEEN gap_start AND gap_end) AS recoverable
FROM gaps
