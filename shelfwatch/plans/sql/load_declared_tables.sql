-- Row count and declared column count of every source table.
SELECT 'categories' AS "table", CAST(COUNT(*) AS BIGINT) AS row_count, CAST(2 AS INTEGER) AS column_count FROM categories
UNION ALL
SELECT 'stores' AS "table", CAST(COUNT(*) AS BIGINT) AS row_count, CAST(6 AS INTEGER) AS column_count FROM stores
UNION ALL
SELECT 'shoppers' AS "table", CAST(COUNT(*) AS BIGINT) AS row_count, CAST(3 AS INTEGER) AS column_count FROM shoppers
UNION ALL
SELECT 'dim_brand' AS "table", CAST(COUNT(*) AS BIGINT) AS row_count, CAST(2 AS INTEGER) AS column_count FROM dim_brand
UNION ALL
SELECT 'brands' AS "table", CAST(COUNT(*) AS BIGINT) AS row_count, CAST(2 AS INTEGER) AS column_count FROM brands
UNION ALL
SELECT 'products' AS "table", CAST(COUNT(*) AS BIGINT) AS row_count, CAST(9 AS INTEGER) AS column_count FROM products
UNION ALL
SELECT 'dim_product' AS "table", CAST(COUNT(*) AS BIGINT) AS row_count, CAST(3 AS INTEGER) AS column_count FROM dim_product
UNION ALL
SELECT 'app_users' AS "table", CAST(COUNT(*) AS BIGINT) AS row_count, CAST(2 AS INTEGER) AS column_count FROM app_users
UNION ALL
SELECT 'listings' AS "table", CAST(COUNT(*) AS BIGINT) AS row_count, CAST(17 AS INTEGER) AS column_count FROM listings
UNION ALL
SELECT 'link_events' AS "table", CAST(COUNT(*) AS BIGINT) AS row_count, CAST(7 AS INTEGER) AS column_count FROM link_events
UNION ALL
SELECT 'receipt_lines' AS "table", CAST(COUNT(*) AS BIGINT) AS row_count, CAST(11 AS INTEGER) AS column_count FROM receipt_lines
UNION ALL
SELECT 'daily_product_sales' AS "table", CAST(COUNT(*) AS BIGINT) AS row_count, CAST(5 AS INTEGER) AS column_count FROM daily_product_sales
