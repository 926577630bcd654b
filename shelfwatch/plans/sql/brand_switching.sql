-- Shoppers of a market by the brand they spent most on in the prior and in the current 28 days.
WITH spent AS (
    SELECT l.state, p.category, l.customer_key, p.brand, l.transaction_date_local >= DATE '{as_of}' - 28 AS is_current,
           SUM(COALESCE(l.base_price - l.discount, 0)) AS amount
    FROM receipt_lines l
    JOIN shoppers s ON s.customer_key = l.customer_key
    JOIN dim_product p ON l.insights_product_key = p.insights_product_key
    WHERE l.state IS NOT NULL AND l.exclude_from_insights <> 1 AND p.brand <> 'House Brand'
      AND p.category IS NOT NULL AND l.transaction_date_local >= DATE '{as_of}' - 56 AND l.transaction_date_local < DATE '{as_of}'
    GROUP BY ALL
),
main AS (
    SELECT * FROM spent
    QUALIFY ROW_NUMBER() OVER (PARTITION BY state, category, customer_key, is_current ORDER BY amount DESC, brand) = 1
),
moves AS (
    SELECT state, category, customer_key, MAX(brand) FILTER (NOT is_current) AS from_brand, MAX(brand) FILTER (is_current) AS to_brand
    FROM main GROUP BY state, category, customer_key
)
SELECT state, category, from_brand, to_brand, COUNT(*) AS shoppers FROM moves GROUP BY ALL
