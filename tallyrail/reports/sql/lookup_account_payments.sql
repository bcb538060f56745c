SELECT payment_id, debtor_account, creditor_account, payment_method, amount, currency, status, execution_date,
    CASE WHEN creditor_account != 4400000001 THEN 'out'
         WHEN debtor_account != 4400000001 THEN 'in' ELSE 'own' END AS direction
FROM stage_payments
WHERE 4400000001 IN (debtor_account, creditor_account) AND status = 'COMPLETED'
    AND execution_date BETWEEN DATE '2025-09-01' AND DATE '2025-10-15'
