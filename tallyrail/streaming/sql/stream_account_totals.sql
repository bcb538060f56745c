SELECT party_id AS account_id, currency, count(*) AS transactions,
    sum(if(kind = 'DEPOSIT', amount, 0)) AS deposits, sum(if(kind = 'DEPOSIT', 0, amount)) AS other_amount
FROM ${last_messages}
WHERE entity = 'transactions' AND status = 'COMPLETED'
GROUP BY ALL
