-- Shoppers by their first day with a brand in a state, and those who bought it again within 28 days.
WITH bought AS (
    SELECT DISTINCT l.state, p.brand, l.customer_key, CAST(l.transaction_date_local AS DATE) AS day
    FROM receipt_lines l
    JOIN shoppers s ON s.customer_key = l.customer_key
    JOIN dim_product p ON l.insights_product_key = p.insights_product_key
    WHERE l.state IS NOT NULL AND l.exclude_from_insights <> 1 AND p.brand <> 'House Brand'
      AND l.transaction_date_local < DATE '{as_of}'
),
trial AS (SELECT state, brand, customer_key, MIN(day) AS day FROM bought GROUP BY state, brand, customer_key),
counted AS (
    SELECT t.state, t.brand,
           EXISTS (SELECT 1 FROM bought b WHERE b.state = t.state AND b.brand = t.brand AND b.customer_key = t.customer_key
                                            AND b.day > t.day AND b.day <= t.day + 28) AS again
    FROM trial t WHERE t.day + 28 < DATE '{as_of}'
)
SELECT state, brand, COUNT(*) AS trial_shoppers, COUNT(*) FILTER (again) AS repeat_shoppers,
       COUNT(*) FILTER (again) / CAST(COUNT(*) AS DOUBLE) AS repeat_share
FROM counted GROUP BY state, brand
