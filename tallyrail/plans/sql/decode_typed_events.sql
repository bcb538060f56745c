SELECT id, entity, record_id, party_id, creditor_account, kind, amount, approved_amount, currency,
    interest_rate, term_months, status, business_date, event_timestamp
FROM ${decoded_events} WHERE well_formed
