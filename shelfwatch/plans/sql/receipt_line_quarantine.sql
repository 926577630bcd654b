-- Receipt lines failing validation, with the first reason each fails.
WITH numbered AS (
    SELECT r.*, ROW_NUMBER() OVER (PARTITION BY receipt_id, state, company_id, store_id, customer_key, insights_product_key, base_price, discount, transaction_date_local, is_delivery, exclude_from_insights) AS copy_no
    FROM receipt_lines r
),
checked AS (
    SELECT n.*,
           CASE WHEN copy_no > 1 THEN 'duplicate'
                WHEN store_id IS NULL THEN 'null_store'
                WHEN NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_id = n.store_id) THEN 'unknown_store'
                WHEN NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.insights_product_key = n.insights_product_key)
                    THEN 'unknown_product'
                WHEN discount > base_price THEN 'negative_net' END AS reason
    FROM numbered n
)
SELECT receipt_id, state, company_id, store_id, customer_key, insights_product_key, base_price, discount, transaction_date_local, is_delivery, exclude_from_insights, reason FROM checked WHERE reason IS NOT NULL
