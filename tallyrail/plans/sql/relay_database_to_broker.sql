SELECT entity, count(*) FILTER (record_id > mark) AS published,
    mark AS previous_watermark, greatest(mark, max(record_id)) AS new_watermark
FROM ${entity_marks} LEFT JOIN ${core_records} USING (entity)
GROUP BY entity, mark
