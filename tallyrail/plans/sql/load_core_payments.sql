WITH core_ids AS (SELECT payment_id AS id FROM core_payments), requests AS (
    SELECT request_id, payment_id AS given_id,
        struct_pack(debtor_account, creditor_account, payment_method := payment_method[:30], amount,
            currency := currency[:3], status := coalesce(status[:20], 'CREATED'),
            execution_date := coalesce(execution_date, submitted_at::DATE),
            created_at := coalesce(created_at, submitted_at),
            updated_at := coalesce(updated_at, submitted_at)) AS filled,
        CASE WHEN length(rtrim(payment_method, ' ')) > 30 OR length(rtrim(currency, ' ')) > 3
                  OR length(rtrim(status, ' ')) > 20 THEN 'too_long'
             WHEN debtor_account IS NULL OR creditor_account IS NULL OR payment_method IS NULL
                  OR amount IS NULL OR currency IS NULL THEN 'null_value'
             WHEN filled['payment_method'] NOT IN ('SEPA', 'INSTANT', 'CARD', 'DIRECT_DEBIT') OR amount <= 0
                  OR filled['status'] NOT IN ('CREATED', 'PROCESSING', 'COMPLETED', 'FAILED', 'CANCELLED')
                  THEN 'check_failed' END AS fault
    FROM payment_inserts
)
SELECT request_id, outcome, if(outcome = 'inserted', stored_id, NULL) AS payment_id,
    unnest(if(outcome = 'inserted', filled, NULL))
FROM ${decided_inserts}
