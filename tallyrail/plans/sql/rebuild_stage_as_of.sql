SELECT entity, record_id, id AS raw_id, party_id, creditor_account, kind, amount, approved_amount, currency,
    interest_rate, term_months, status, business_date, event_timestamp
FROM ${decoded_events}
WHERE well_formed AND received_at <= TIMESTAMPTZ '2025-11-10 00:00:00+00'
QUALIFY id = max(id) OVER (PARTITION BY entity, record_id)
