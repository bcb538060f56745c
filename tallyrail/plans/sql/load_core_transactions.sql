WITH core_ids AS (SELECT transaction_id AS id FROM core_transactions), requests AS (
    SELECT request_id, transaction_id AS given_id,
        struct_pack(account_id, transaction_type := transaction_type[:30], amount, currency := currency[:3],
            status := coalesce(status[:20], 'PENDING'), booking_date := coalesce(booking_date, submitted_at::DATE),
            created_at := coalesce(created_at, submitted_at),
            updated_at := coalesce(updated_at, submitted_at)) AS filled,
        CASE WHEN length(rtrim(transaction_type, ' ')) > 30 OR length(rtrim(currency, ' ')) > 3
                  OR length(rtrim(status, ' ')) > 20 THEN 'too_long'
             WHEN account_id IS NULL OR transaction_type IS NULL OR amount IS NULL OR currency IS NULL THEN 'null_value'
             WHEN filled['transaction_type'] NOT IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'FEE') OR amount <= 0
                  OR filled['status'] NOT IN ('PENDING', 'COMPLETED', 'REJECTED', 'CANCELLED')
                  THEN 'check_failed' END AS fault
    FROM transaction_inserts
)
SELECT request_id, outcome, if(outcome = 'inserted', stored_id, NULL) AS transaction_id,
    unnest(if(outcome = 'inserted', filled, NULL))
FROM ${decided_inserts}
