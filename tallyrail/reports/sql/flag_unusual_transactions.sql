SELECT transaction_id, account_id, currency, amount,
    count(*) OVER history AS history_rows, sum(amount) OVER history AS history_total
FROM core_transactions
WINDOW history AS (
    PARTITION BY account_id, currency ORDER BY created_at, transaction_id ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
QUALIFY history_rows >= 10 AND amount::DECIMAL(30,2) * history_rows > 10 * history_total
