SELECT kafka_topic, date_trunc('hour', published_at) AS hour_start,
    sum(deliveries)::BIGINT AS deliveries,
    count(*) AS messages,
    count(*) FILTER (NOT storable) AS unstorable,
    count(*) FILTER (storable AND NOT well_formed) AS malformed,
    count(*) FILTER (well_formed AND published_at > event_timestamp + INTERVAL 1 HOUR) AS late,
    count(*) FILTER (NOT well_formed) * 10 > count(*) AS alert
FROM ${decoded_messages}
GROUP BY ALL
