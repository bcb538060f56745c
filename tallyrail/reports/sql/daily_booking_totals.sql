SELECT CASE grouping(status, transaction_type) WHEN 0 THEN 'type' WHEN 1 THEN 'status' ELSE 'day' END AS total_level,
    booking_date, currency, status, transaction_type,
    count(*) AS transactions, count(DISTINCT account_id) AS accounts, sum(amount) AS total_amount
FROM stage_transactions
GROUP BY booking_date, currency, ROLLUP (status, transaction_type)
