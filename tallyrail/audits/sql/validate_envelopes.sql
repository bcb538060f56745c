SELECT id, entity, envelope_error AS error_message FROM ${decoded_events} WHERE processing_status = 'NEW'
