WITH objects AS (
    SELECT id, event_type, unnest(['envelope', 'data']) AS found_in, unnest([body, data_json]) AS doc
    FROM ${decoded_events} WHERE is_object
), members AS (
    SELECT id, event_type, found_in, unnest(json_keys(doc)) AS name, unnest(json_extract(doc, '$.*')) AS content,
        generate_subscripts(json_keys(doc), 1) AS place
    FROM objects
), typed AS (
    -- The names and values of data are tagged; see top_members.
    SELECT id, event_type, found_in, if(found_in = 'data', name[2:], name) AS member_name,
        CASE WHEN found_in = 'data' AND regexp_matches(content, '^"[^s]') THEN 'number'
             ELSE coalesce(MAP {'"': 'string', 't': 'boolean', 'f': 'boolean', 'n': 'null', '{': 'object', '[': 'array'}
                           [left(coalesce(content::VARCHAR, 'null'), 1)], 'number') END AS json_type
    FROM members
    QUALIFY place = max(place) OVER (PARTITION BY id, found_in, name)
)
SELECT event_type, found_in, member_name, json_type, count(*) AS events, min(id) AS first_id, max(id) AS last_id
FROM typed GROUP BY ALL
