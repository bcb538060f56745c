WITH positions AS (
    SELECT kafka_topic, partition_id, kafka_offset, published_at, id IS NOT NULL AS landed,
        max(kafka_offset) FILTER (id IS NOT NULL) OVER (PARTITION BY kafka_topic, partition_id) AS landed_offset,
        coalesce(kafka_offset > landed_offset, true) AS waits
    FROM (SELECT DISTINCT * FROM topic_messages) LEFT JOIN raw_events USING (kafka_topic, partition_id, kafka_offset)
)
SELECT kafka_topic, partition_id, count(*) AS messages, max(kafka_offset) AS end_offset, landed_offset,
    count(*) FILTER (waits) AS waiting, count(*) FILTER (NOT waits AND NOT landed) AS holes,
    min(published_at) FILTER (waits) AS oldest_waiting_at
FROM positions GROUP BY ALL
