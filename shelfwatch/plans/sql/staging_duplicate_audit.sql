-- Per table: rows, distinct rows, and key values repeated across rows.
SELECT 'categories' AS "table", 'category_id' AS key_column, CAST(COUNT(*) AS BIGINT) AS row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM categories) d) AS distinct_row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT category_id FROM categories WHERE category_id IS NOT NULL GROUP BY category_id HAVING COUNT(*) > 1) k)
           AS repeated_keys
FROM categories
UNION ALL
SELECT 'stores' AS "table", 'store_id' AS key_column, CAST(COUNT(*) AS BIGINT) AS row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM stores) d) AS distinct_row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT store_id FROM stores WHERE store_id IS NOT NULL GROUP BY store_id HAVING COUNT(*) > 1) k)
           AS repeated_keys
FROM stores
UNION ALL
SELECT 'shoppers' AS "table", 'customer_key' AS key_column, CAST(COUNT(*) AS BIGINT) AS row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM shoppers) d) AS distinct_row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT customer_key FROM shoppers WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING COUNT(*) > 1) k)
           AS repeated_keys
FROM shoppers
UNION ALL
SELECT 'dim_brand' AS "table", 'brand_id' AS key_column, CAST(COUNT(*) AS BIGINT) AS row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM dim_brand) d) AS distinct_row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT brand_id FROM dim_brand WHERE brand_id IS NOT NULL GROUP BY brand_id HAVING COUNT(*) > 1) k)
           AS repeated_keys
FROM dim_brand
UNION ALL
SELECT 'brands' AS "table", 'brand_id' AS key_column, CAST(COUNT(*) AS BIGINT) AS row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM brands) d) AS distinct_row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT brand_id FROM brands WHERE brand_id IS NOT NULL GROUP BY brand_id HAVING COUNT(*) > 1) k)
           AS repeated_keys
FROM brands
UNION ALL
SELECT 'products' AS "table", 'product_id' AS key_column, CAST(COUNT(*) AS BIGINT) AS row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM products) d) AS distinct_row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1) k)
           AS repeated_keys
FROM products
UNION ALL
SELECT 'dim_product' AS "table", 'insights_product_key' AS key_column, CAST(COUNT(*) AS BIGINT) AS row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM dim_product) d) AS distinct_row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT insights_product_key FROM dim_product WHERE insights_product_key IS NOT NULL GROUP BY insights_product_key HAVING COUNT(*) > 1) k)
           AS repeated_keys
FROM dim_product
UNION ALL
SELECT 'app_users' AS "table", 'id' AS key_column, CAST(COUNT(*) AS BIGINT) AS row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM app_users) d) AS distinct_row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT id FROM app_users WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1) k)
           AS repeated_keys
FROM app_users
UNION ALL
SELECT 'listings' AS "table", 'imported_product_id' AS key_column, CAST(COUNT(*) AS BIGINT) AS row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM listings) d) AS distinct_row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT imported_product_id FROM listings WHERE imported_product_id IS NOT NULL GROUP BY imported_product_id HAVING COUNT(*) > 1) k)
           AS repeated_keys
FROM listings
UNION ALL
SELECT 'link_events' AS "table", 'id' AS key_column, CAST(COUNT(*) AS BIGINT) AS row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM link_events) d) AS distinct_row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT id FROM link_events WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1) k)
           AS repeated_keys
FROM link_events
UNION ALL
SELECT 'receipt_lines' AS "table", 'receipt_id' AS key_column, CAST(COUNT(*) AS BIGINT) AS row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM receipt_lines) d) AS distinct_row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT receipt_id FROM receipt_lines WHERE receipt_id IS NOT NULL GROUP BY receipt_id HAVING COUNT(*) > 1) k)
           AS repeated_keys
FROM receipt_lines
UNION ALL
SELECT 'daily_product_sales' AS "table", 'state' AS key_column, CAST(COUNT(*) AS BIGINT) AS row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM daily_product_sales) d) AS distinct_row_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT state FROM daily_product_sales WHERE state IS NOT NULL GROUP BY state HAVING COUNT(*) > 1) k)
           AS repeated_keys
FROM daily_product_sales
