-- Each core record with the message that an extract makes of it.
WITH typed AS (
    SELECT *,
        CASE WHEN entity = 'transactions' THEN 'TRANSACTION_CREATED'
             WHEN entity = 'payments' THEN if(status = 'COMPLETED', 'PAYMENT_COMPLETED', 'PAYMENT_CREATED')
             ELSE if(status IN ('APPROVED', 'ACTIVE'), 'CREDIT_APPROVED', 'CREDIT_REQUESTED') END AS event_type,
        replace(strftime(created_at, '"%Y-%m-%dT%H:%M:%S.%f+00:00"'), '.000000', '') AS created_json,
        replace(strftime(updated_at, '"%Y-%m-%dT%H:%M:%S.%f+00:00"'), '.000000', '') AS updated_json
    FROM ${core_records}
)
SELECT *, 'core.' || entity AS kafka_topic, party_id::VARCHAR AS message_key, created_at AS event_timestamp,
    concat(
        '{"event_id": ', record_id, ', "event_type": "', event_type,
        '", "source_system": "CORE_BANKING", "source_schema": "core", "source_table": "', entity,
        '", "event_timestamp": ', created_json, ', "data": {',
        CASE entity
            WHEN 'transactions' THEN concat(
                '"transaction_id": ', record_id, ', "account_id": ', party_id,
                ', "transaction_type": ', to_json(kind), ', "amount": "', amount,
                '", "currency": ', to_json(currency), ', "status": ', to_json(status),
                ', "booking_date": "', business_date, '"')
            WHEN 'payments' THEN concat(
                '"payment_id": ', record_id, ', "debtor_account": ', party_id,
                ', "creditor_account": ', creditor_account, ', "payment_method": ', to_json(kind),
                ', "amount": "', amount, '", "currency": ', to_json(currency), ', "status": ', to_json(status),
                ', "execution_date": "', business_date, '"')
            ELSE concat(
                '"credit_id": ', record_id, ', "customer_id": ', party_id, ', "credit_type": ', to_json(kind),
                ', "requested_amount": "', amount,
                '", "approved_amount": ', coalesce('"' || approved_amount || '"', 'null'),
                ', "currency": ', to_json(currency),
                ', "interest_rate": ', coalesce('"' || interest_rate || '"', 'null'),
                ', "term_months": ', coalesce(term_months::VARCHAR, 'null'), ', "status": ', to_json(status))
        END,
        ', "created_at": ', created_json, ', "updated_at": ', updated_json, '}}'
    ) AS message_value
FROM typed
