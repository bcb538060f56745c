SELECT processed_at::DATE AS error_day, event_type,
    left(regexp_replace(error_message, '[0-9]+', '#', 'g'), 60) AS error_kind,
    count(*) AS events, min(id) AS first_id, max(id) AS last_id
FROM raw_events WHERE processing_status = 'ERROR' GROUP BY ALL
