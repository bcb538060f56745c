WITH visible AS (
    SELECT entity, record_id, date_trunc('minute', created_at) + INTERVAL 1 MINUTE AS run_at FROM ${core_records}
), marked AS (
    SELECT *, greatest(0, max(record_id) OVER (
        PARTITION BY entity ORDER BY run_at GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark
    FROM visible
)
SELECT entity, run_at, count(*) FILTER (record_id > mark) AS published, count(*) FILTER (record_id <= mark) AS skipped,
    mark AS previous_watermark, greatest(mark, max(record_id)) AS new_watermark
FROM marked GROUP BY entity, run_at, mark
