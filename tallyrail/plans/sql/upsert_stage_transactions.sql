SELECT record_id AS transaction_id, party_id AS account_id, kind AS transaction_type, amount, currency, status,
    business_date AS booking_date, event_timestamp, kafka_topic, partition_id, kafka_offset, loaded_at
FROM ${upserted_stage} WHERE entity = 'transactions'
