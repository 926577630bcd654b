-- Brands first linked in a category since D-7 (detected with a known store), listing ids with or without one.
WITH linked AS (
    SELECT l.imported_product_id, l.link_date, s.state, p.category, b.name AS brand
    FROM listings l
    JOIN products p ON l.product_id = p.product_id
    JOIN dim_brand b ON p.brand_id = b.brand_id
    JOIN stores s ON l.store_id = s.store_id
),
pairs AS (
    SELECT category, brand, MIN(link_date) AS link_dt FROM linked
    WHERE category IS NOT NULL AND brand IS NOT NULL
    GROUP BY category, brand
    HAVING MIN(link_date) >= DATE '{as_of}' - 7
),
any_store AS (
    SELECT l.imported_product_id, p.category, b.name AS brand
    FROM listings l
    JOIN products p ON l.product_id = p.product_id
    JOIN dim_brand b ON p.brand_id = b.brand_id
)
SELECT p.category, p.brand, p.link_dt,
       string_agg(CAST(a.imported_product_id AS VARCHAR), ', ' ORDER BY a.imported_product_id) AS variations
FROM pairs p JOIN any_store a ON a.category = p.category AND a.brand = p.brand
GROUP BY p.category, p.brand, p.link_dt
ORDER BY p.category
