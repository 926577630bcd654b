-- Brands ranked within the top 10 of their market in the current week (sold_on >= D-7), ties kept.
WITH f AS (
    SELECT d.state, p.category, p.brand, SUM(d.sales) AS total_sales, SUM(d.quantity) AS total_quantity
    FROM daily_product_sales d
    JOIN dim_product p ON d.insights_product_key = p.insights_product_key
    WHERE d.sold_on >= DATE '{as_of}' - 7 AND p.brand <> 'House Brand'
    GROUP BY d.state, p.category, p.brand
),
r AS (
    SELECT *, RANK() OVER (PARTITION BY state, category
                           ORDER BY total_sales DESC NULLS FIRST, total_quantity DESC NULLS FIRST) AS market_rank,
           CAST(total_sales AS DOUBLE)
               / NULLIF(CAST(SUM(total_sales) OVER (PARTITION BY state, category) AS DOUBLE), 0) AS market_share
    FROM f
)
SELECT state, category, brand, CAST(total_sales AS DECIMAL(38,4)) AS total_sales,
       CAST(total_quantity AS BIGINT) AS total_quantity, CAST(market_rank AS INTEGER) AS market_rank, market_share
FROM r WHERE market_rank <= 10
