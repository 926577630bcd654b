-- Net sales per state over midnight D-30 to midnight D-1, total, per day (/30) and line count.
SELECT state, CAST(SUM(base_price - discount) AS DECIMAL(38,4)) AS state_sales,
       CAST(SUM(base_price - discount) AS DOUBLE) / 30.0 AS avg_daily_state_sales,
       CAST(COUNT(*) AS BIGINT) AS line_count
FROM receipt_lines
WHERE transaction_date_local BETWEEN DATE '{as_of}' - 30 AND DATE '{as_of}' - 1 AND state IS NOT NULL
GROUP BY state
