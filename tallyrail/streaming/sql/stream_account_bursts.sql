WITH windowed AS (
    SELECT party_id AS account_id, record_id, event_timestamp,
        time_bucket(INTERVAL 5 MINUTE, event_timestamp) - to_minutes(unnest([0, 5])) AS window_start
    FROM ${decoded_messages} WHERE well_formed AND entity = 'transactions'
)
SELECT account_id, window_start, count(DISTINCT record_id) AS transactions,
    min(event_timestamp) AS first_at, max(event_timestamp) AS last_at
FROM windowed GROUP BY ALL HAVING transactions >= 4
