WITH published AS (
    SELECT DISTINCT entity, record_id, true AS sent FROM ${decoded_messages} WHERE well_formed
)
SELECT entity, mark AS stored_mark,
    (SELECT max(record_id) FROM published WHERE published.entity = marks.entity) AS published_mark,
    if(mark IS NULL, NULL, count(*) FILTER (record_id > mark)) AS pending,
    if(mark IS NULL, NULL, count(*) FILTER (record_id > mark AND sent)) AS would_repeat,
    if(mark IS NULL, NULL, count(*) FILTER (
        record_id <= mark AND sent IS NULL AND created_at >= (SELECT min(published_at) FROM topic_messages)
    )) AS passed_over
FROM ${entity_marks} AS marks
LEFT JOIN ${core_records} USING (entity)
LEFT JOIN published USING (entity, record_id)
GROUP BY marks.entity, mark
