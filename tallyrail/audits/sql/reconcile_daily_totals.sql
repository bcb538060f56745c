WITH core AS (
    SELECT entity, business_date, currency, count(*) AS n, sum(amount) AS total FROM ${core_records} GROUP BY ALL
), stage AS (
    SELECT entity, business_date, currency, count(*) AS n, sum(amount) AS total FROM ${stage_records} GROUP BY ALL
)
SELECT entity, business_date, currency,
    coalesce(core.n, 0) AS core_count, coalesce(core.total, 0) AS core_amount,
    coalesce(stage.n, 0) AS stage_count, coalesce(stage.total, 0) AS stage_amount,
    core_amount - stage_amount AS amount_gap, core_count = stage_count AND amount_gap = 0 AS balanced
FROM core FULL JOIN stage USING (entity, business_date, currency)
WHERE entity != 'credit'
