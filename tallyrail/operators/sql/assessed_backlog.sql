-- The decoded backlog, with the other record that holds an event's position and whether it applies.
SELECT event.*, nullif(holder.record_id, event.record_id) AS holder_id, well_formed AND holder_id IS NULL AS applies
FROM ${decoded_events} AS event
LEFT JOIN ${stage_records} AS holder USING (entity, kafka_topic, partition_id, kafka_offset)
WHERE processing_status = 'NEW'
