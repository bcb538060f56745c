WITH cycles AS (
    SELECT unnest([1, 2, 3, 4]) AS cycle_no, entity
    FROM (VALUES ('transactions'), ('payments'), ('credit')) AS e(entity)
), marks AS (
    SELECT *, TIMESTAMPTZ '2025-09-01 00:00:00+00' + to_months(cycle_no) AS moment,
        (SELECT greatest(0, max(record_id)) FROM ${core_records} AS core
         WHERE core.entity = cycles.entity
           AND created_at < TIMESTAMPTZ '2025-09-01 00:00:00+00' + to_months(cycle_no)) AS new_watermark
    FROM cycles
), runs AS (
    SELECT *, lag(new_watermark, 1, 0) OVER (PARTITION BY entity ORDER BY cycle_no) AS previous_watermark FROM marks
), sent AS (
    SELECT runs.*, count(core.record_id) AS published, count(staged.record_id) AS added, sum(staged.amount) AS amount
    FROM runs
    LEFT JOIN ${core_records} AS core
        ON core.entity = runs.entity AND core.created_at < moment AND core.record_id > previous_watermark
    LEFT JOIN ${stageable_core} AS staged ON staged.entity = core.entity AND staged.record_id = core.record_id
    GROUP BY ALL
)
SELECT cycle_no, entity, published, previous_watermark, new_watermark,
    (sum(added) OVER so_far)::BIGINT AS stage_rows, coalesce(sum(amount) OVER so_far, 0) AS stage_checksum
FROM sent
WINDOW so_far AS (PARTITION BY entity ORDER BY cycle_no)
