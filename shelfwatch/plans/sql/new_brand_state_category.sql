-- Brands first linked in a (state, category) since D-7, with the listing ids of the combination.
WITH linked AS (
    SELECT l.imported_product_id, l.link_date, s.state, p.category, b.name AS brand
    FROM listings l
    JOIN products p ON l.product_id = p.product_id
    JOIN dim_brand b ON p.brand_id = b.brand_id
    JOIN stores s ON l.store_id = s.store_id
),
keys AS (
    SELECT state, category, brand, MIN(link_date) AS link_dt FROM linked
    WHERE state IS NOT NULL AND category IS NOT NULL AND brand IS NOT NULL
    GROUP BY state, category, brand
    HAVING MIN(link_date) >= DATE '{as_of}' - 7
)
SELECT k.state, k.category, k.brand, k.link_dt,
       string_agg(CAST(l.imported_product_id AS VARCHAR), ', ' ORDER BY l.imported_product_id) AS variations
FROM keys k JOIN linked l ON l.state = k.state AND l.category = k.category AND l.brand = k.brand
GROUP BY k.state, k.category, k.brand, k.link_dt
