WITH backlog AS (
    SELECT *, if(row_number() OVER (ORDER BY id) <= 100, 1, 2) AS run,
        TIMESTAMPTZ '2026-01-01 00:00:00+00' + to_minutes(run - 1) AS loaded_at
    FROM ${assessed_backlog}
), first_run AS (
    SELECT * FROM (SELECT * FROM ${stage_records} UNION ALL BY NAME SELECT * FROM backlog WHERE run = 1 AND applies)
    QUALIFY row_number() OVER (PARTITION BY entity, record_id ORDER BY id DESC NULLS LAST) = 1
), applying AS (
    SELECT event.* FROM backlog AS event
    LEFT JOIN first_run AS holder USING (entity, kafka_topic, partition_id, kafka_offset)
    WHERE event.run = 2 AND event.well_formed AND coalesce(holder.record_id = event.record_id, true)
), second_run AS (
    SELECT * FROM (SELECT * FROM first_run UNION ALL BY NAME SELECT * FROM applying)
    QUALIFY row_number() OVER (PARTITION BY entity, record_id ORDER BY id DESC NULLS LAST) = 1
)
SELECT run_no, entity, record_id, party_id, creditor_account, kind, amount, approved_amount, currency, interest_rate,
    term_months, status, business_date, event_timestamp, kafka_topic, partition_id, kafka_offset, loaded_at
FROM (SELECT 1 AS run_no, * FROM first_run UNION ALL BY NAME SELECT 2 AS run_no, * FROM second_run)
