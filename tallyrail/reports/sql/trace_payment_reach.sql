WITH RECURSIVE usable AS (
    SELECT payment_id, debtor_account, creditor_account, created_at FROM core_payments
    WHERE status = 'COMPLETED' AND created_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00'
), chain_ends AS (
    SELECT * FROM usable WHERE debtor_account = 4400000001
    UNION
    SELECT usable.* FROM chain_ends
    JOIN usable ON usable.debtor_account = chain_ends.creditor_account AND usable.created_at > chain_ends.created_at
)
SELECT creditor_account AS account_id, created_at AS reached_at, payment_id AS via_payment_id
FROM chain_ends WHERE creditor_account != 4400000001
QUALIFY row_number() OVER (PARTITION BY creditor_account ORDER BY created_at, payment_id) = 1
