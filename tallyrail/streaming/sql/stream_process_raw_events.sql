SELECT entity, record_id, id AS raw_id, party_id, amount, currency, status, event_timestamp
FROM ${upserted_stage}
