-- Adds `outcome` and `stored_id` to the rows of `requests`, which have `given_id` and `fault`.
SELECT *,
    CASE WHEN fault IS NOT NULL THEN fault
         WHEN given_id IS NULL THEN 'inserted'
         WHEN given_id IN (SELECT id FROM core_ids) OR turn > 1 THEN 'duplicate_key'
         ELSE 'inserted' END AS outcome,
    coalesce(given_id, turn + coalesce(greatest((SELECT max(id) FROM core_ids), max(given_id) OVER ()), 0)) AS stored_id
FROM (SELECT *, row_number() OVER (PARTITION BY fault, given_id ORDER BY request_id) AS turn FROM requests)
