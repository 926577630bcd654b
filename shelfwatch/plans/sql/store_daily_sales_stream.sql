-- Daily store sales over distinct lines: a re-sent identical line counts once.
WITH lines AS (SELECT DISTINCT * FROM receipt_lines)
SELECT store_id, CAST(transaction_date_local AS DATE) AS sale_date,
       CAST(SUM(base_price - discount) AS DECIMAL(38,4)) AS net_sales,
       CAST(COUNT(*) AS BIGINT) AS line_count, CAST(COUNT(DISTINCT receipt_id) AS BIGINT) AS receipt_count
FROM lines WHERE store_id IS NOT NULL
GROUP BY 1, 2
