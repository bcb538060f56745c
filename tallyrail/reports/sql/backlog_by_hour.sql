WITH steps(step, moment) AS (
    SELECT 'arrived', received_at FROM raw_events WHERE received_at IS NOT NULL
    UNION ALL
    SELECT processing_status, greatest(received_at, processed_at) FROM raw_events
    WHERE received_at IS NOT NULL AND processed_at IS NOT NULL AND processing_status IN ('PROCESSED', 'ERROR')
), hourly AS (
    SELECT date_trunc('hour', moment) AS hour_start, count(*) FILTER (step = 'arrived') AS arrived,
        count(*) FILTER (step = 'PROCESSED') AS processed, count(*) FILTER (step = 'ERROR') AS errors
    FROM steps GROUP BY ALL
)
SELECT *, (sum(arrived - processed - errors) OVER (ORDER BY hour_start))::BIGINT AS backlog FROM hourly
