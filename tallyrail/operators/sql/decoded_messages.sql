-- Each distinct message with its number of deliveries, its header and its record.
WITH bodies AS (
    SELECT *, message_value AS body, count(*) AS deliveries FROM topic_messages GROUP BY ALL
), headed AS (
    SELECT *, [CASE WHEN token LIKE 's%' THEN token[2:] WHEN regexp_full_match(token, '-?[0-9]+s') THEN token[:-2] END
               FOR token IN [top_values[list_position(top_names, 'sevent_id')],
                             top_values[list_position(top_names, 'sevent_type')]]] AS head
    FROM ${top_members}
), envelopes AS (
    SELECT *, coalesce(json_valid(body) AND greatest(0, length(head[1]), length(head[2])) <= 100, false) AS storable,
        if(storable, head[1], NULL) AS event_id, if(storable, head[2], NULL) AS event_type
    FROM headed
)
SELECT * FROM ${typed_records}
