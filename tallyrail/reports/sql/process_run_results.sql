SELECT run_no, min(id) AS first_id, max(id) AS last_id,
    count(*) FILTER (applies) AS processed, count(*) FILTER (NOT applies) AS errors, count(*) AS total
FROM (SELECT id, applies, (row_number() OVER (ORDER BY id) + 99) // 100 AS run_no FROM ${assessed_backlog})
GROUP BY run_no
