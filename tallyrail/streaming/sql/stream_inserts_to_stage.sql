WITH offered AS (
    SELECT 'transactions' AS entity, * RENAME (transaction_id AS record_id, account_id AS party_id,
           transaction_type AS kind, booking_date AS business_date)
    FROM ${load_core_transactions}
    UNION ALL BY NAME
    SELECT 'payments' AS entity, * RENAME (payment_id AS record_id, debtor_account AS party_id,
           payment_method AS kind, execution_date AS business_date)
    FROM ${load_core_payments}
    UNION ALL BY NAME
    SELECT 'credit' AS entity, * RENAME (credit_id AS record_id, customer_id AS party_id,
           credit_type AS kind, requested_amount AS amount)
    FROM ${load_core_credit}
), core AS (
    SELECT * FROM ${stageable_core}
    UNION ALL BY NAME
    SELECT *, created_at AS event_timestamp FROM offered WHERE outcome = 'inserted'
)
SELECT entity, record_id, request_id, party_id, creditor_account, kind, amount, approved_amount, currency,
    interest_rate, term_months, status, business_date, event_timestamp
FROM core JOIN ${entity_marks} USING (entity)
WHERE record_id > mark
