SELECT transaction_id, account_id, currency, booking_date, row_number() OVER lines AS line_no,
    if(transaction_type = 'DEPOSIT', amount, -amount) AS signed_amount, sum(signed_amount) OVER lines AS balance
FROM stage_transactions
WHERE status = 'COMPLETED' AND transaction_type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'FEE')
WINDOW lines AS (PARTITION BY account_id, currency ORDER BY booking_date, event_timestamp, transaction_id)
