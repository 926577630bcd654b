-- Pairs of brands in one basket, by state, with how much more often they meet than by chance.
WITH held AS (
    SELECT DISTINCT l.state, l.receipt_id, p.brand
    FROM receipt_lines l
    JOIN dim_product p ON l.insights_product_key = p.insights_product_key
    WHERE l.state IS NOT NULL AND l.exclude_from_insights <> 1 AND p.brand <> 'House Brand'
),
each_brand AS (SELECT state, brand, COUNT(*) AS n FROM held GROUP BY state, brand),
total AS (SELECT state, COUNT(DISTINCT receipt_id) AS n FROM held GROUP BY state),
pairs AS (
    SELECT a.state, a.brand AS brand_a, b.brand AS brand_b, COUNT(*) AS n
    FROM held a JOIN held b ON a.state = b.state AND a.receipt_id = b.receipt_id AND a.brand < b.brand
    GROUP BY a.state, a.brand, b.brand
)
SELECT p.state, p.brand_a, p.brand_b, p.n AS baskets_both, a.n AS baskets_a, b.n AS baskets_b,
       CAST(p.n AS DOUBLE) * t.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p
JOIN each_brand a ON a.state = p.state AND a.brand = p.brand_a
JOIN each_brand b ON b.state = p.state AND b.brand = p.brand_b
JOIN total t ON t.state = p.state
