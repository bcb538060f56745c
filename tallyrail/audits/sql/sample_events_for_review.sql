SELECT id, event_type, processing_status, payload, sha256('review:' || id) AS ticket,
    count(*) OVER (PARTITION BY event_type, processing_status) AS stratum_size
FROM raw_events
QUALIFY row_number() OVER (PARTITION BY event_type, processing_status ORDER BY ticket) <= 20
