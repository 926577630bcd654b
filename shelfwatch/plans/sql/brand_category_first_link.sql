-- Per (category, brand): first link date, linked rows and distinct listings.
WITH linked AS (
    SELECT l.imported_product_id, l.link_date, s.state, p.category, b.name AS brand
    FROM listings l
    JOIN products p ON l.product_id = p.product_id
    JOIN dim_brand b ON p.brand_id = b.brand_id
    JOIN stores s ON l.store_id = s.store_id
)
SELECT category, brand, MIN(link_date) AS first_link_date, CAST(COUNT(*) AS BIGINT) AS linked_rows,
       CAST(COUNT(DISTINCT imported_product_id) AS BIGINT) AS distinct_listings
FROM linked WHERE category IS NOT NULL AND brand IS NOT NULL
GROUP BY category, brand
