-- Raw events with their record, their faults and their first structural error.
WITH bodies AS (
    SELECT *, if(json_type(payload) = 'VARCHAR', json_extract_string(payload, '$'), payload) AS body FROM raw_events
), envelopes AS ${top_members}
SELECT *,
    MAP {'transactions': 'transaction', 'payments': 'payment', 'credit': 'credit'}[entity] AS noun,
    CASE WHEN coalesce(event_id, '') = '' THEN 'event_id is missing'
         WHEN coalesce(event_type, '') = '' THEN 'event_type is missing'
         WHEN entity IS NULL THEN 'Unsupported event type: ' || event_type
         WHEN NOT is_object THEN 'Payload must be a valid JSON object'
         WHEN data_json IS NULL THEN 'payload.data must contain the ' || noun || ' object'
         WHEN coalesce(time_token, 's') IN ('s', 'false', '[]', '{}')
              OR try_cast(rtrim(time_token, 's') AS DOUBLE) = 0 THEN 'event_timestamp is missing'
         ELSE 'Missing ' || noun || ' fields: ' || missing END AS envelope_error
FROM ${typed_records}
