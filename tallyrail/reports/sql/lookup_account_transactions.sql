SELECT * FROM stage_transactions
WHERE account_id = 4400000001 AND booking_date BETWEEN DATE '2025-09-15' AND DATE '2025-10-15'
