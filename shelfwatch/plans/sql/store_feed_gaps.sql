-- Runs of at least 7 days before the run date without a line of an active store that has sold before.
WITH days AS (
    SELECT DISTINCT store_id, CAST(transaction_date_local AS DATE) AS day
    FROM receipt_lines WHERE transaction_date_local < DATE '{as_of}'
),
bounds AS (SELECT store_id, day, LEAD(day) OVER (PARTITION BY store_id ORDER BY day) AS following FROM days)
SELECT b.store_id, s.state, b.day + 1 AS gap_start, COALESCE(b.following, DATE '{as_of}') - 1 AS gap_end,
       CAST(COALESCE(b.following, DATE '{as_of}') - b.day - 1 AS INTEGER) AS silent_days, b.following IS NULL AS ongoing
FROM bounds b JOIN stores s ON s.store_id = b.store_id
WHERE s.active = 1 AND COALESCE(b.following, DATE '{as_of}') - b.day - 1 >= 7
