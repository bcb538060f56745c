SELECT entity, record_id, id AS raw_id, party_id, amount, currency, status, event_timestamp,
    count(*) OVER record AS events_processed
FROM ${decoded_events}
WHERE processing_status = 'NEW' AND well_formed
WINDOW record AS (PARTITION BY entity, record_id)
QUALIFY id = max(id) OVER record
