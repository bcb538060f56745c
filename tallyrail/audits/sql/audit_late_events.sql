SELECT id, entity, record_id, event_timestamp,
    max(event_timestamp) OVER (record ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before,
    lead(id) OVER record IS NULL AS is_last
FROM ${decoded_events}
WHERE well_formed
WINDOW record AS (PARTITION BY entity, record_id ORDER BY id)
QUALIFY event_timestamp < newest_before
