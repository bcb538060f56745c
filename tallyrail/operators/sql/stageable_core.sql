-- The core records as the stage tables would hold them.
SELECT * REPLACE (kind[:30] AS kind, currency[:3] AS currency, status[:20] AS status), created_at AS event_timestamp
FROM ${core_records} AS core
WHERE length(rtrim(core.kind, ' ')) <= 30
    AND length(rtrim(core.currency, ' ')) <= 3
    AND length(rtrim(core.status, ' ')) <= 20
