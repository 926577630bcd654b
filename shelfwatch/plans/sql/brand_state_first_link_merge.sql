-- The stored first link date per (state, brand) equals the full-history first link date.
WITH linked AS (
    SELECT l.imported_product_id, l.link_date, s.state, p.category, b.name AS brand
    FROM listings l
    JOIN products p ON l.product_id = p.product_id
    JOIN dim_brand b ON p.brand_id = b.brand_id
    JOIN stores s ON l.store_id = s.store_id
)
SELECT state, brand, MIN(link_date) AS first_link_date
FROM linked WHERE state IS NOT NULL AND brand IS NOT NULL
GROUP BY state, brand
