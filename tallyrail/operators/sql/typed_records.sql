-- Adds the record and its faults to the rows of `envelopes`, which have a header and top members.
WITH routed AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no,
        CASE WHEN event_type = 'TRANSACTION_CREATED' THEN 'transactions'
             WHEN event_type IN ('PAYMENT_CREATED', 'PAYMENT_COMPLETED') THEN 'payments'
             WHEN event_type IN ('CREDIT_REQUESTED', 'CREDIT_APPROVED') THEN 'credit' END AS entity,
        top_values[list_position(top_names, 'sevent_timestamp')] AS time_token,
        nullif(regexp_extract(top_values[list_position(top_names, 'sdata')], '^\{.*'), '') AS data_json,
        list_reverse(json_keys(data_json)) AS data_names,
        list_reverse(json_extract_string(data_json, '$.*')) AS data_values
    FROM envelopes
), fields(place, field, form, size, required, transactions, payments, credit) AS (VALUES
    (1, 'record_id', 'long', NULL, true, 'transaction_id', 'payment_id', 'credit_id'),
    (2, 'party_id', 'long', NULL, true, 'account_id', 'debtor_account', 'customer_id'),
    (3, 'creditor_account', 'long', NULL, true, NULL, 'creditor_account', NULL),
    (4, 'kind', 'text', 30, true, 'transaction_type', 'payment_method', 'credit_type'),
    (5, 'amount', 'decimal', 16, true, 'amount', 'amount', 'requested_amount'),
    (6, 'approved_amount', 'decimal', 16, false, NULL, NULL, 'approved_amount'),
    (7, 'currency', 'text', 3, true, 'currency', 'currency', 'currency'),
    (8, 'interest_rate', 'decimal', 3, false, NULL, NULL, 'interest_rate'),
    (9, 'term_months', 'int', NULL, false, NULL, NULL, 'term_months'),
    (10, 'status', 'text', 20, true, 'status', 'status', 'status'),
    (11, 'business_date', 'date', NULL, true, 'booking_date', 'execution_date', NULL),
    (12, 'event_timestamp', 'time', NULL, true, 'event_timestamp', 'event_timestamp', 'event_timestamp')
), tokens AS (
    SELECT row_no, place, field, form, size, required, field_name,
        if(form = 'time', time_token, data_values[list_position(data_names, 's' || field_name)]) AS token,
        if(token LIKE 's%', token[2:], NULL) AS string,
        if(regexp_matches(token, '^-?[0-9]'), rtrim(token, 's'), NULL) AS number,
        if(regexp_full_match(string, ' *[+-]?[0-9]+ *'), string, NULL) AS whole,
        coalesce(number, if(regexp_full_match(string, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
                            string, NULL)) AS numeral,
        coalesce(string, if(regexp_full_match(number, '-?[0-9]+'), number, NULL)) AS words,
        if(regexp_full_match(string, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                                     || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?') AND string NOT LIKE '0000%',
           string, NULL) AS iso
    FROM routed JOIN fields UNPIVOT (field_name FOR entity IN (transactions, payments, credit)) USING (entity)
), readings AS (
    SELECT *,
        CASE form
            WHEN 'long' THEN try_cast(coalesce(whole, trunc(try_cast(number AS DECIMAL(38,18)))::VARCHAR,
                                               MAP {'true': '1', 'false': '0'}[token]) AS BIGINT)::VARCHAR
            WHEN 'int' THEN try_cast(try_cast(coalesce(whole, number) AS DECIMAL(38,0)) AS INT)::VARCHAR
            WHEN 'decimal'
                THEN if(size = 3, try_cast(numeral AS DECIMAL(5,2)), try_cast(numeral AS DECIMAL(18,2)))::VARCHAR
            WHEN 'text' THEN if(length(rtrim(words, ' ')) <= size, left(words, size), NULL)
            WHEN 'date' THEN try_cast(iso[:10] AS DATE)::VARCHAR
            ELSE try_cast(iso AS TIMESTAMPTZ)::VARCHAR
        END AS reading,
        CASE WHEN token IS NULL THEN if(required, 'missing', NULL)
             WHEN reading IS NULL THEN if(form = 'text' AND words IS NOT NULL, 'too_long', 'invalid') END AS problem
    FROM tokens
), gathered AS (
    SELECT row_no, map(list(field), list(reading)) AS got,
        list({'field_name': field_name, 'problem': problem} ORDER BY place) FILTER (problem IS NOT NULL) AS faults,
        string_agg(field_name, ', ' ORDER BY place) FILTER (problem = 'missing') AS missing
    FROM readings GROUP BY row_no
)
SELECT routed.* EXCLUDE (row_no, top_names, top_values, data_names, data_values), faults, missing,
    got['record_id']::BIGINT AS record_id, got['party_id']::BIGINT AS party_id,
    got['creditor_account']::BIGINT AS creditor_account, got['kind'] AS kind,
    got['amount']::DECIMAL(18,2) AS amount, got['approved_amount']::DECIMAL(18,2) AS approved_amount,
    got['currency'] AS currency, got['interest_rate']::DECIMAL(5,2) AS interest_rate,
    got['term_months']::INT AS term_months, got['status'] AS status,
    got['business_date']::DATE AS business_date, got['event_timestamp']::TIMESTAMPTZ AS event_timestamp,
    coalesce(event_id != '' AND entity IS NOT NULL AND faults IS NULL, false) AS content_ok,
    content_ok AND kafka_topic IS NOT NULL AND partition_id IS NOT NULL AND kafka_offset IS NOT NULL AS well_formed
FROM routed LEFT JOIN gathered USING (row_no)
