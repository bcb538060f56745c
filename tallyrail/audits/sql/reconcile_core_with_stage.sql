WITH compared AS (
    SELECT entity, record_id, core.party_id IS NOT NULL AS in_core, stage.party_id IS NOT NULL AS in_stage,
        CASE entity
            WHEN 'transactions' THEN ['account_id', 'transaction_type', 'amount', 'booking_date']
            WHEN 'payments' THEN ['debtor_account', 'payment_method', 'amount', 'execution_date']
            ELSE ['customer_id', 'credit_type', 'requested_amount'] END AS own,
        concat_ws(',',
            if(core.party_id != stage.party_id, own[1], NULL),
            if(core.creditor_account != stage.creditor_account, 'creditor_account', NULL),
            if(core.kind != stage.kind, own[2], NULL),
            if(core.amount != stage.amount, own[3], NULL),
            if(core.approved_amount IS DISTINCT FROM stage.approved_amount, 'approved_amount', NULL),
            if(core.currency != stage.currency, 'currency', NULL),
            if(core.interest_rate IS DISTINCT FROM stage.interest_rate, 'interest_rate', NULL),
            if(core.term_months IS DISTINCT FROM stage.term_months, 'term_months', NULL),
            if(core.status != stage.status, 'status', NULL),
            if(core.business_date != stage.business_date, own[4], NULL)) AS differing
    FROM ${core_records} AS core FULL JOIN ${stage_records} AS stage USING (entity, record_id)
)
SELECT entity, record_id,
    CASE WHEN in_core AND in_stage THEN 'differs' WHEN in_stage THEN 'missing_in_core'
         WHEN mark IS NULL OR record_id > mark THEN 'not_extracted' ELSE 'missing_in_stage' END AS finding,
    if(in_core AND in_stage, differing, NULL) AS differing_columns
FROM compared JOIN ${entity_marks} USING (entity)
WHERE NOT (in_core AND in_stage AND differing = '')
