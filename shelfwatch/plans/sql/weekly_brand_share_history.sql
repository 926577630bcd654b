-- Every brand's weekly (Monday to Sunday) sales, share and rank in its market, over all weeks.
WITH f AS (
    SELECT CAST(date_trunc('week', d.sold_on) AS DATE) AS week_start, d.state, p.category, p.brand,
           SUM(d.sales) AS total_sales, SUM(d.quantity) AS total_quantity
    FROM daily_product_sales d
    JOIN dim_product p ON d.insights_product_key = p.insights_product_key
    WHERE p.brand <> 'House Brand'
    GROUP BY 1, 2, 3, 4
)
SELECT week_start, state, category, brand, CAST(total_sales AS DECIMAL(38,4)) AS total_sales,
       CAST(total_quantity AS BIGINT) AS total_quantity,
       CAST(total_sales AS DOUBLE)
           / NULLIF(CAST(SUM(total_sales) OVER (PARTITION BY week_start, state, category) AS DOUBLE), 0) AS market_share,
       CAST(RANK() OVER (PARTITION BY week_start, state, category
                         ORDER BY total_sales DESC NULLS FIRST, total_quantity DESC NULLS FIRST) AS INTEGER) AS market_rank
FROM f
