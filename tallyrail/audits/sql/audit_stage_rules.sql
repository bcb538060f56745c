WITH checked(entity, record_id, column_name, bad_value, holds) AS (
    SELECT 'transactions', transaction_id,
        unnest(['transaction_type', 'status', 'amount']),
        unnest([transaction_type, status, amount::VARCHAR]),
        unnest([transaction_type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'FEE'),
                status IN ('PENDING', 'COMPLETED', 'REJECTED', 'CANCELLED'), amount > 0])
    FROM stage_transactions
    UNION ALL
    SELECT 'payments', payment_id,
        unnest(['payment_method', 'status', 'amount']),
        unnest([payment_method, status, amount::VARCHAR]),
        unnest([payment_method IN ('SEPA', 'INSTANT', 'CARD', 'DIRECT_DEBIT'),
                status IN ('CREATED', 'PROCESSING', 'COMPLETED', 'FAILED', 'CANCELLED'), amount > 0])
    FROM stage_payments
    UNION ALL
    SELECT 'credit', credit_id,
        unnest(['credit_type', 'status', 'requested_amount', 'approved_amount', 'interest_rate', 'term_months']),
        unnest([credit_type, status, requested_amount::VARCHAR, approved_amount::VARCHAR,
                interest_rate::VARCHAR, term_months::VARCHAR]),
        unnest([credit_type IN ('PERSONAL', 'MORTGAGE', 'CAR', 'OVERDRAFT'),
                status IN ('REQUESTED', 'UNDER_REVIEW', 'APPROVED', 'REJECTED', 'ACTIVE', 'CLOSED'),
                requested_amount > 0, approved_amount >= 0, interest_rate >= 0, term_months > 0])
    FROM stage_credit
)
SELECT entity, record_id, column_name, bad_value FROM checked WHERE NOT holds
