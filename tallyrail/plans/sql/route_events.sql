SELECT id, coalesce(entity, 'unroutable') AS route, kafka_topic != 'core.' || entity AS wrong_topic
FROM ${decoded_events} WHERE processing_status = 'NEW'
