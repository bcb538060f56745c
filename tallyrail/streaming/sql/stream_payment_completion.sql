WITH seen AS (
    SELECT record_id AS payment_id, event_type, published_at,
        min(published_at) FILTER (event_type = 'PAYMENT_CREATED') OVER (PARTITION BY record_id) AS created_seen_at
    FROM ${decoded_messages} WHERE well_formed AND entity = 'payments'
), matched AS (
    SELECT payment_id, created_seen_at,
        min(published_at) FILTER (event_type = 'PAYMENT_COMPLETED') AS completed_seen_at
    FROM seen WHERE published_at >= created_seen_at GROUP BY ALL
)
SELECT *, epoch_us(completed_seen_at) - epoch_us(created_seen_at) AS wait_micros,
    CASE WHEN wait_micros IS NULL THEN 'open' WHEN wait_micros <= 86400000000 THEN 'on_time' ELSE 'slow' END AS outcome
FROM matched
