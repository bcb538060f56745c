SELECT record_id AS payment_id, party_id AS debtor_account, creditor_account, kind AS payment_method, amount,
    currency, status, business_date AS execution_date,
    event_timestamp, kafka_topic, partition_id, kafka_offset, loaded_at
FROM ${upserted_stage} WHERE entity = 'payments'
