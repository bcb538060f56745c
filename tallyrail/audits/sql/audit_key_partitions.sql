WITH per_partition AS (
    SELECT kafka_topic, message_key, partition_id, count(DISTINCT kafka_offset) AS positions
    FROM topic_messages WHERE message_key IS NOT NULL GROUP BY ALL
)
SELECT kafka_topic, message_key, count(*) AS partition_count, sum(positions)::BIGINT AS messages,
    first(partition_id ORDER BY positions DESC, partition_id) AS home_partition,
    (sum(positions) - max(positions))::BIGINT AS stray_messages
FROM per_partition GROUP BY ALL HAVING count(*) > 1
