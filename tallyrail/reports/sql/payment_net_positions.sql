WITH sent AS (
    SELECT debtor_account AS account_id, execution_date, currency, count(*) AS n, sum(amount) AS total
    FROM stage_payments WHERE status = 'COMPLETED' GROUP BY ALL
), received AS (
    SELECT creditor_account AS account_id, execution_date, currency, count(*) AS n, sum(amount) AS total
    FROM stage_payments WHERE status = 'COMPLETED' GROUP BY ALL
)
SELECT account_id, execution_date, currency,
    coalesce(sent.n, 0) AS sent_count, coalesce(sent.total, 0) AS sent_amount,
    coalesce(received.n, 0) AS received_count, coalesce(received.total, 0) AS received_amount,
    received_amount - sent_amount AS net_amount
FROM sent FULL JOIN received USING (account_id, execution_date, currency)
