-- Per predicted category: linked listings and those whose catalog product has another category.
WITH rows AS (
    SELECT DISTINCT l.imported_product_id, c.category AS predicted_category, p.category AS product_category
    FROM listings l
    JOIN categories c ON l.predicted_category_id = c.category_id
    JOIN products p ON l.product_id = p.product_id
)
SELECT predicted_category, CAST(COUNT(DISTINCT imported_product_id) AS BIGINT) AS linked_listings,
       CAST(COUNT(DISTINCT CASE WHEN product_category IS NULL OR product_category <> predicted_category
                                THEN imported_product_id END) AS BIGINT) AS mismatched,
       CAST(COUNT(DISTINCT CASE WHEN product_category IS NULL OR product_category <> predicted_category
                                THEN imported_product_id END) AS DOUBLE)
           / NULLIF(CAST(COUNT(DISTINCT imported_product_id) AS DOUBLE), 0) AS mismatch_share
FROM rows GROUP BY predicted_category
