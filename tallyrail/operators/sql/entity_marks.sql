-- Each entity and its mark, null if it has none.
SELECT entity, last_processed_id AS mark
FROM (VALUES ('transactions'), ('payments'), ('credit')) AS entities(entity)
LEFT JOIN extract_marks ON source_schema = 'core' AND source_table = entity
