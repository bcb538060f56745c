SELECT entity, record_id, message.status AS published_status, core.status AS core_status,
    message.amount AS published_amount, core.amount AS core_amount, published_at, updated_at
FROM ${core_records} AS core JOIN ${last_messages} AS message USING (entity, record_id)
WHERE updated_at > published_at AND (message.status != core.status OR message.amount != core.amount)
