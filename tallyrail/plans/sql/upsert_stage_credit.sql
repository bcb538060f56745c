SELECT record_id AS credit_id, party_id AS customer_id, kind AS credit_type, amount AS requested_amount,
    approved_amount, currency, interest_rate, term_months, status,
    event_timestamp, kafka_topic, partition_id, kafka_offset, loaded_at
FROM ${upserted_stage} WHERE entity = 'credit'
