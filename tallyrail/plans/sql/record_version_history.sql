WITH states AS (
    SELECT *, to_json((party_id, creditor_account, kind, amount::VARCHAR, approved_amount::VARCHAR, currency,
                       interest_rate, term_months, status, business_date))::VARCHAR AS state
    FROM ${decoded_events} WHERE well_formed
), changes AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY entity, record_id ORDER BY id) AS changed FROM states
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY entity, record_id ORDER BY id) AS version_no FROM changes
)
SELECT entity, record_id, version_no, min(id) AS from_raw_id,
    lead(min(id)) OVER (PARTITION BY entity, record_id ORDER BY version_no) AS to_raw_id,
    first(received_at ORDER BY id) AS received_at, count(*) AS events, status, amount
FROM numbered
GROUP BY entity, record_id, version_no, status, amount
