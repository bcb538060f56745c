SELECT staged.entity, staged.record_id, id AS raw_id,
    CASE WHEN id IS NULL THEN 'no_raw_event'
         WHEN NOT well_formed THEN 'malformed_event'
         WHEN staged.entity != event.entity OR staged.record_id != event.record_id THEN 'other_record'
         WHEN (staged.party_id, staged.creditor_account, staged.kind, staged.amount, staged.approved_amount,
               staged.currency, staged.interest_rate, staged.term_months, staged.status, staged.business_date,
               staged.event_timestamp) IS DISTINCT FROM
              (event.party_id, event.creditor_account, event.kind, event.amount, event.approved_amount,
               event.currency, event.interest_rate, event.term_months, event.status, event.business_date,
               event.event_timestamp) THEN 'values_differ'
         ELSE 'matches' END AS verdict
FROM ${stage_records} AS staged
LEFT JOIN ${decoded_events} AS event USING (kafka_topic, partition_id, kafka_offset)
QUALIFY row_number() OVER (PARTITION BY staged.entity, staged.record_id ORDER BY id) = 1
