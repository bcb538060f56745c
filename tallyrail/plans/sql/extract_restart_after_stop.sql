SELECT record_id AS payment_id, party_id AS debtor_account, creditor_account, kind AS payment_method, amount,
    currency, status, business_date AS execution_date, event_timestamp,
    2::BIGINT AS raw_copies, (SELECT max(payment_id) FROM core_payments) AS stored_mark
FROM ${stageable_core} JOIN ${entity_marks} USING (entity)
WHERE entity = 'payments' AND record_id > mark
