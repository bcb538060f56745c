WITH RECURSIVE events AS MATERIALIZED (
    SELECT id, entity, record_id, holder_id FROM ${assessed_backlog} WHERE well_formed
), applied AS (
    SELECT * FROM events WHERE holder_id IS NULL
    UNION
    SELECT events.* FROM events
    JOIN applied ON applied.entity = events.entity AND applied.record_id = events.holder_id AND applied.id < events.id
)
SELECT events.*, min(applied.id) IS NOT NULL AS accepted, min(applied.id) AS freed_by
FROM events
LEFT JOIN applied ON applied.entity = events.entity AND applied.record_id = events.holder_id AND applied.id < events.id
WHERE events.holder_id IS NOT NULL
GROUP BY ALL
