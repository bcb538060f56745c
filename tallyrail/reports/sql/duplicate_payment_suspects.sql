SELECT payment_id, lag(payment_id) OVER alike AS previous_payment_id, debtor_account, creditor_account, amount,
    currency, epoch_us(created_at) - epoch_us(lag(created_at) OVER alike) AS gap_micros
FROM core_payments
WHERE status NOT IN ('FAILED', 'CANCELLED')
WINDOW alike AS (PARTITION BY debtor_account, creditor_account, amount, currency ORDER BY created_at, payment_id)
QUALIFY gap_micros <= 600000000
