-- Sales and lines per state, product and day, over distinct receipt lines that count for insights.
SELECT state, insights_product_key, CAST(transaction_date_local AS DATE) AS sold_on,
       CAST(SUM(base_price - discount) AS DECIMAL(38,4)) AS sales, COUNT(*) AS quantity
FROM (SELECT DISTINCT * FROM receipt_lines)
WHERE state IS NOT NULL AND exclude_from_insights <> 1
GROUP BY ALL
