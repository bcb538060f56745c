WITH aged AS (
    SELECT *, (max(loaded_at) OVER ())::DATE - event_timestamp::DATE AS age FROM ${stage_records}
)
SELECT entity, status, currency,
    CASE WHEN age > 30 THEN '31+' WHEN age > 7 THEN '8-30' WHEN age > 1 THEN '2-7' ELSE '0-1' END AS age_band,
    count(*) AS records, sum(amount) AS total_amount, min(event_timestamp) AS oldest_at
FROM aged
WHERE entity = 'transactions' AND status = 'PENDING'
    OR entity = 'payments' AND status IN ('CREATED', 'PROCESSING')
    OR entity = 'credit' AND status IN ('REQUESTED', 'UNDER_REVIEW')
GROUP BY ALL
