WITH under_way AS (
    SELECT * FROM (
        SELECT 1 AS layer, * FROM ${decoded_events} WHERE processing_status = 'NEW'
        UNION ALL BY NAME
        SELECT 2 AS layer, * FROM ${decoded_messages}
        ANTI JOIN raw_events USING (kafka_topic, partition_id, kafka_offset)
    )
    WHERE well_formed
    QUALIFY row_number() OVER (
        PARTITION BY entity, record_id
        ORDER BY layer DESC, id DESC, published_at DESC, kafka_topic DESC, partition_id DESC, kafka_offset DESC) = 1
), known AS (
    SELECT (entity, record_id, party_id, creditor_account, kind, amount, approved_amount, currency,
            interest_rate, term_months, status, business_date) AS state
    FROM (SELECT * FROM ${stage_records} UNION ALL BY NAME SELECT * FROM under_way)
)
SELECT entity, record_id, kafka_topic, message_key, event_type, event_timestamp
FROM ${core_messages}
JOIN ${entity_marks} USING (entity)
SEMI JOIN ${stage_records} USING (entity, record_id)
ANTI JOIN known ON state IS NOT DISTINCT FROM (entity, record_id, party_id, creditor_account, kind, amount,
    approved_amount, currency, interest_rate, term_months, status, business_date)
WHERE record_id <= mark
