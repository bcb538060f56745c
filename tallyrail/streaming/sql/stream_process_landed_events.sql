WITH given AS (SELECT * FROM ${decoded_events} WHERE well_formed), landed AS (
    SELECT *, (SELECT coalesce(max(id), 0) FROM raw_events)
        + row_number() OVER (ORDER BY published_at, kafka_topic, partition_id, kafka_offset) AS id
    FROM ${decoded_messages} ANTI JOIN raw_events USING (kafka_topic, partition_id, kafka_offset)
    WHERE well_formed
), waiting AS (
    SELECT * FROM given WHERE processing_status = 'NEW' UNION ALL BY NAME SELECT * FROM landed
), last_applied AS (
    SELECT entity, record_id, max(id) AS last_id
    FROM (SELECT * FROM waiting UNION ALL BY NAME SELECT * FROM given WHERE processing_status = 'PROCESSED')
    GROUP BY ALL
), requeued AS (
    SELECT given.* FROM given LEFT JOIN last_applied USING (entity, record_id)
    WHERE processing_status = 'ERROR' AND coalesce(id > last_id, true)
)
SELECT entity, record_id, party_id, amount, currency, status, event_timestamp, kafka_topic, partition_id, kafka_offset,
    count(*) OVER (PARTITION BY entity, record_id) AS events_processed
FROM (SELECT * FROM waiting UNION ALL BY NAME SELECT * FROM requeued)
QUALIFY row_number() OVER (PARTITION BY entity, record_id ORDER BY id DESC) = 1
