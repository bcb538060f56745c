SELECT credit_type, status, currency, count(*) AS credits, count(DISTINCT customer_id) AS customers,
    sum(requested_amount) AS requested_total, sum(approved_amount) AS approved_total,
    sum(approved_amount::DECIMAL(30,2) * interest_rate) FILTER (approved_amount > 0)
        / sum(approved_amount) FILTER (approved_amount > 0 AND interest_rate IS NOT NULL) AS weighted_rate,
    avg(term_months) AS mean_term
FROM stage_credit GROUP BY ALL
