SELECT entity, record_id, count(*) AS publications, sum(deliveries - 1)::BIGINT AS redeliveries,
    count(DISTINCT (party_id, creditor_account, kind, amount, approved_amount, currency,
                    interest_rate, term_months, status, business_date)) AS versions,
    min(published_at) AS first_published_at, max(published_at) AS last_published_at
FROM ${decoded_messages} WHERE well_formed
GROUP BY ALL HAVING count(*) > 1
