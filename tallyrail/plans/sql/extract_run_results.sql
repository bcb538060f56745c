WITH first_run AS (
    SELECT entity, 1 AS run_no, count(*) FILTER (record_id > mark) AS published,
        mark AS previous_watermark, greatest(mark, max(record_id)) AS new_watermark
    FROM ${entity_marks} LEFT JOIN ${core_records} USING (entity)
    WHERE mark IS NOT NULL
    GROUP BY entity, mark
)
SELECT * FROM first_run
UNION ALL
SELECT entity, 2, 0, new_watermark, new_watermark FROM first_run
