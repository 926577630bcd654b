-- Per store with listings: distinct listings, linked ones, ones linked to a known product.
SELECT s.store_id, s.state, CAST(COUNT(DISTINCT l.imported_product_id) AS BIGINT) AS listings,
       CAST(COUNT(DISTINCT CASE WHEN l.product_id IS NOT NULL THEN l.imported_product_id END) AS BIGINT) AS linked,
       CAST(COUNT(DISTINCT CASE WHEN p.product_id IS NOT NULL THEN l.imported_product_id END) AS BIGINT) AS catalog_linked,
       CAST(COUNT(DISTINCT CASE WHEN l.product_id IS NOT NULL THEN l.imported_product_id END) AS DOUBLE)
           / NULLIF(CAST(COUNT(DISTINCT l.imported_product_id) AS DOUBLE), 0) AS linked_share
FROM listings l
JOIN stores s ON l.store_id = s.store_id
LEFT JOIN products p ON l.product_id = p.product_id
GROUP BY s.store_id, s.state
