WITH all_keys(key_name, key_value) AS (
    SELECT 'transaction_id', transaction_id::VARCHAR FROM core_transactions
    UNION ALL SELECT 'transaction_id', transaction_id::VARCHAR FROM transaction_inserts
    UNION ALL SELECT 'payment_id', payment_id::VARCHAR FROM core_payments
    UNION ALL SELECT 'payment_id', payment_id::VARCHAR FROM payment_inserts
    UNION ALL SELECT 'credit_id', credit_id::VARCHAR FROM core_credit
    UNION ALL SELECT 'credit_id', credit_id::VARCHAR FROM credit_inserts
    UNION ALL SELECT 'message_position', kafka_topic || '/' || partition_id || '/' || kafka_offset FROM topic_messages
    UNION ALL SELECT 'raw_position', kafka_topic || '/' || partition_id || '/' || kafka_offset FROM raw_events
)
SELECT key_name, key_value, count(*) AS copies
FROM all_keys WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
