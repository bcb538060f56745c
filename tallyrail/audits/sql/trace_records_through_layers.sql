WITH in_topics AS (
    SELECT entity, record_id, count(*) AS n FROM ${decoded_messages} WHERE well_formed GROUP BY ALL
), in_raw AS (
    SELECT entity, record_id, count(*) AS n, last(processing_status ORDER BY id) AS last_raw_status
    FROM ${decoded_events} WHERE well_formed GROUP BY ALL
)
SELECT entity, record_id, coalesce(in_topics.n, 0) AS messages, coalesce(in_raw.n, 0) AS raw_rows, last_raw_status,
    CASE WHEN loaded_at IS NOT NULL THEN 'stage' WHEN raw_rows > 0 THEN 'raw'
         WHEN messages > 0 THEN 'topic' ELSE 'core' END AS furthest_layer
FROM ${core_records}
LEFT JOIN in_topics USING (entity, record_id)
LEFT JOIN in_raw USING (entity, record_id)
LEFT JOIN ${stage_records} USING (entity, record_id)
