-- Per reference between tables: rows checked, NULL keys, and keys with no partner.
SELECT 'listings.store_id->stores.store_id' AS relation,
       CAST(COUNT(x.store_id) AS BIGINT) AS rows_checked,
       CAST(COUNT(*) - COUNT(x.store_id) AS BIGINT) AS rows_null,
       CAST(COUNT(CASE WHEN x.store_id IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM stores y WHERE y.store_id = x.store_id) THEN 1 END) AS BIGINT) AS rows_orphan
FROM listings x
UNION ALL
SELECT 'listings.product_id->products.product_id' AS relation,
       CAST(COUNT(x.product_id) AS BIGINT) AS rows_checked,
       CAST(COUNT(*) - COUNT(x.product_id) AS BIGINT) AS rows_null,
       CAST(COUNT(CASE WHEN x.product_id IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM products y WHERE y.product_id = x.product_id) THEN 1 END) AS BIGINT) AS rows_orphan
FROM listings x
UNION ALL
SELECT 'listings.predicted_category_id->categories.category_id' AS relation,
       CAST(COUNT(x.predicted_category_id) AS BIGINT) AS rows_checked,
       CAST(COUNT(*) - COUNT(x.predicted_category_id) AS BIGINT) AS rows_null,
       CAST(COUNT(CASE WHEN x.predicted_category_id IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM categories y WHERE y.category_id = x.predicted_category_id) THEN 1 END) AS BIGINT) AS rows_orphan
FROM listings x
UNION ALL
SELECT 'link_events.importedproductid->listings.imported_product_id' AS relation,
       CAST(COUNT(x.importedproductid) AS BIGINT) AS rows_checked,
       CAST(COUNT(*) - COUNT(x.importedproductid) AS BIGINT) AS rows_null,
       CAST(COUNT(CASE WHEN x.importedproductid IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM listings y WHERE y.imported_product_id = x.importedproductid) THEN 1 END) AS BIGINT) AS rows_orphan
FROM link_events x
UNION ALL
SELECT 'link_events.productid->products.product_id' AS relation,
       CAST(COUNT(x.productid) AS BIGINT) AS rows_checked,
       CAST(COUNT(*) - COUNT(x.productid) AS BIGINT) AS rows_null,
       CAST(COUNT(CASE WHEN x.productid IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM products y WHERE y.product_id = x.productid) THEN 1 END) AS BIGINT) AS rows_orphan
FROM link_events x
UNION ALL
SELECT 'link_events.userid->app_users.id' AS relation,
       CAST(COUNT(x.userid) AS BIGINT) AS rows_checked,
       CAST(COUNT(*) - COUNT(x.userid) AS BIGINT) AS rows_null,
       CAST(COUNT(CASE WHEN x.userid IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM app_users y WHERE y.id = x.userid) THEN 1 END) AS BIGINT) AS rows_orphan
FROM link_events x
UNION ALL
SELECT 'products.brand_id->dim_brand.brand_id' AS relation,
       CAST(COUNT(x.brand_id) AS BIGINT) AS rows_checked,
       CAST(COUNT(*) - COUNT(x.brand_id) AS BIGINT) AS rows_null,
       CAST(COUNT(CASE WHEN x.brand_id IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM dim_brand y WHERE y.brand_id = x.brand_id) THEN 1 END) AS BIGINT) AS rows_orphan
FROM products x
UNION ALL
SELECT 'products.brand_id->brands.brand_id' AS relation,
       CAST(COUNT(x.brand_id) AS BIGINT) AS rows_checked,
       CAST(COUNT(*) - COUNT(x.brand_id) AS BIGINT) AS rows_null,
       CAST(COUNT(CASE WHEN x.brand_id IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM brands y WHERE y.brand_id = x.brand_id) THEN 1 END) AS BIGINT) AS rows_orphan
FROM products x
UNION ALL
SELECT 'receipt_lines.store_id->stores.store_id' AS relation,
       CAST(COUNT(x.store_id) AS BIGINT) AS rows_checked,
       CAST(COUNT(*) - COUNT(x.store_id) AS BIGINT) AS rows_null,
       CAST(COUNT(CASE WHEN x.store_id IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM stores y WHERE y.store_id = x.store_id) THEN 1 END) AS BIGINT) AS rows_orphan
FROM receipt_lines x
UNION ALL
SELECT 'receipt_lines.customer_key->shoppers.customer_key' AS relation,
       CAST(COUNT(x.customer_key) AS BIGINT) AS rows_checked,
       CAST(COUNT(*) - COUNT(x.customer_key) AS BIGINT) AS rows_null,
       CAST(COUNT(CASE WHEN x.customer_key IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM shoppers y WHERE y.customer_key = x.customer_key) THEN 1 END) AS BIGINT) AS rows_orphan
FROM receipt_lines x
UNION ALL
SELECT 'receipt_lines.insights_product_key->dim_product.insights_product_key' AS relation,
       CAST(COUNT(x.insights_product_key) AS BIGINT) AS rows_checked,
       CAST(COUNT(*) - COUNT(x.insights_product_key) AS BIGINT) AS rows_null,
       CAST(COUNT(CASE WHEN x.insights_product_key IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM dim_product y WHERE y.insights_product_key = x.insights_product_key) THEN 1 END) AS BIGINT) AS rows_orphan
FROM receipt_lines x
UNION ALL
SELECT 'daily_product_sales.insights_product_key->dim_product.insights_product_key' AS relation,
       CAST(COUNT(x.insights_product_key) AS BIGINT) AS rows_checked,
       CAST(COUNT(*) - COUNT(x.insights_product_key) AS BIGINT) AS rows_null,
       CAST(COUNT(CASE WHEN x.insights_product_key IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM dim_product y WHERE y.insights_product_key = x.insights_product_key) THEN 1 END) AS BIGINT) AS rows_orphan
FROM daily_product_sales x
