-- Brands first linked in a state since D-7, with every linked listing id of the pair.
WITH linked AS (
    SELECT l.imported_product_id, l.link_date, s.state, p.category, b.name AS brand
    FROM listings l
    JOIN products p ON l.product_id = p.product_id
    JOIN dim_brand b ON p.brand_id = b.brand_id
    JOIN stores s ON l.store_id = s.store_id
),
pairs AS (
    SELECT state, brand, MIN(link_date) AS link_dt FROM linked
    WHERE state IS NOT NULL AND brand IS NOT NULL
    GROUP BY state, brand
    HAVING MIN(link_date) >= DATE '{as_of}' - 7
)
SELECT p.state, p.brand, p.link_dt,
       string_agg(CAST(l.imported_product_id AS VARCHAR), ', ' ORDER BY l.imported_product_id) AS variations
FROM pairs p JOIN linked l ON l.state = p.state AND l.brand = p.brand
GROUP BY p.state, p.brand, p.link_dt
ORDER BY p.state
