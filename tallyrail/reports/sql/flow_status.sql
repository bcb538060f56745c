WITH counted AS (
    SELECT entity, 1 AS core_rows, if(record_id <= mark, NULL, 1) AS not_extracted
    FROM ${core_records} JOIN ${entity_marks} USING (entity)
    UNION ALL BY NAME
    SELECT kafka_topic[6:] AS entity, 1 AS not_landed
    FROM (SELECT DISTINCT * FROM topic_messages) ANTI JOIN raw_events USING (kafka_topic, partition_id, kafka_offset)
    WHERE kafka_topic LIKE 'core.%'
    UNION ALL BY NAME
    SELECT entity, if(processing_status = 'NEW', 1, NULL) AS waiting, if(processing_status = 'ERROR', 1, NULL) AS failed
    FROM ${decoded_events} WHERE entity IS NOT NULL AND processing_status IN ('NEW', 'ERROR')
    UNION ALL BY NAME
    SELECT entity, 1 AS staged FROM ${stage_records}
)
SELECT entity, count(COLUMNS(* EXCLUDE entity))
FROM (SELECT entity FROM ${entity_marks}) LEFT JOIN counted USING (entity)
GROUP BY entity
