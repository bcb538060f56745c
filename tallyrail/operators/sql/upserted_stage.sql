-- The stage records after the whole backlog; `id` is that of the event that wrote the row.
SELECT * FROM (
    SELECT * FROM ${stage_records}
    UNION ALL BY NAME
    SELECT *, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS loaded_at FROM ${assessed_backlog} WHERE applies
)
QUALIFY row_number() OVER (PARTITION BY entity, record_id ORDER BY id DESC NULLS LAST) = 1
