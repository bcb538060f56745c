-- The three core tables in the record layout.
SELECT 'transactions' AS entity, * RENAME (transaction_id AS record_id, account_id AS party_id,
       transaction_type AS kind, booking_date AS business_date)
FROM core_transactions
UNION ALL BY NAME
SELECT 'payments' AS entity, * RENAME (payment_id AS record_id, debtor_account AS party_id,
       payment_method AS kind, execution_date AS business_date)
FROM core_payments
UNION ALL BY NAME
SELECT 'credit' AS entity, * RENAME (credit_id AS record_id, customer_id AS party_id,
       credit_type AS kind, requested_amount AS amount)
FROM core_credit
