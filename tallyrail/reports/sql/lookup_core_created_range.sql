SELECT entity, record_id, party_id, amount, currency, status, created_at
FROM ${core_records}
WHERE created_at >= TIMESTAMPTZ '2025-10-25 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-11-01 00:00:00+00'
