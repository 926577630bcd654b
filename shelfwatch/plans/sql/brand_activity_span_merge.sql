-- The stored first and last sale days equal those of the full-history span.
SELECT d.state, p.category, p.brand, MIN(d.sold_on) AS first_sale, MAX(d.sold_on) AS last_sale
FROM daily_product_sales d
JOIN dim_product p ON d.insights_product_key = p.insights_product_key
WHERE d.state IS NOT NULL AND p.category IS NOT NULL AND p.brand IS NOT NULL
GROUP BY d.state, p.category, p.brand
