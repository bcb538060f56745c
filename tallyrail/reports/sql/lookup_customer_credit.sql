SELECT credit_id, customer_id, credit_type, requested_amount, approved_amount, currency, interest_rate, term_months,
    status, credit_type = 'MORTGAGE' AND status IN ('REQUESTED', 'UNDER_REVIEW') AS is_match
FROM stage_credit
QUALIFY bool_or(is_match) OVER (PARTITION BY customer_id)
