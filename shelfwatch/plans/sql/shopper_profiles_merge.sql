-- One profile per loyalty shopper over distinct receipt lines.
WITH lines AS (
    SELECT DISTINCT l.* FROM receipt_lines l JOIN shoppers s ON s.customer_key = l.customer_key
),
main AS (
    SELECT customer_key, store_id FROM lines WHERE store_id IS NOT NULL GROUP BY customer_key, store_id
    QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_key ORDER BY COUNT(DISTINCT receipt_id) DESC, store_id) = 1
)
SELECT l.customer_key, MIN(l.transaction_date_local) AS first_purchase, MAX(l.transaction_date_local) AS last_purchase,
       COUNT(DISTINCT l.receipt_id) AS receipts, CAST(SUM(l.base_price - l.discount) AS DECIMAL(38,4)) AS net_sales,
       ANY_VALUE(m.store_id) AS main_store_id
FROM lines l LEFT JOIN main m ON m.customer_key = l.customer_key
GROUP BY l.customer_key
