WITH core_ids AS (SELECT credit_id AS id FROM core_credit), requests AS (
    SELECT request_id, credit_id AS given_id,
        struct_pack(customer_id, credit_type := credit_type[:30], requested_amount, approved_amount,
            currency := currency[:3], interest_rate, term_months, status := coalesce(status[:20], 'REQUESTED'),
            created_at := coalesce(created_at, submitted_at),
            updated_at := coalesce(updated_at, submitted_at)) AS filled,
        CASE WHEN length(rtrim(credit_type, ' ')) > 30 OR length(rtrim(currency, ' ')) > 3
                  OR length(rtrim(status, ' ')) > 20 THEN 'too_long'
             WHEN customer_id IS NULL OR credit_type IS NULL OR requested_amount IS NULL OR currency IS NULL
                  THEN 'null_value'
             WHEN filled['credit_type'] NOT IN ('PERSONAL', 'MORTGAGE', 'CAR', 'OVERDRAFT')
                  OR filled['status'] NOT IN ('REQUESTED', 'UNDER_REVIEW', 'APPROVED', 'REJECTED', 'ACTIVE', 'CLOSED')
                  OR requested_amount <= 0 OR approved_amount < 0 OR interest_rate < 0 OR term_months <= 0
                  THEN 'check_failed' END AS fault
    FROM credit_inserts
)
SELECT request_id, outcome, if(outcome = 'inserted', stored_id, NULL) AS credit_id,
    unnest(if(outcome = 'inserted', filled, NULL))
FROM ${decided_inserts}
