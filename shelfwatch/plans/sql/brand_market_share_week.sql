-- Each brand's totals, average price, rank and share in its state and category market, [D-7, D+1).
WITH f AS (
    SELECT d.state, p.category, p.brand, SUM(d.sales) AS total_sales, SUM(d.quantity) AS total_quantity
    FROM daily_product_sales d
    JOIN dim_product p ON d.insights_product_key = p.insights_product_key
    WHERE d.sold_on >= DATE '{as_of}' - 7 AND d.sold_on < DATE '{as_of}' + 1 AND p.brand <> 'House Brand'
    GROUP BY d.state, p.category, p.brand
)
SELECT state, category, brand, CAST(total_sales AS DECIMAL(38,4)) AS total_sales,
       CAST(total_quantity AS BIGINT) AS total_quantity,
       CAST(total_sales AS DOUBLE) / NULLIF(CAST(total_quantity AS DOUBLE), 0) AS aip,
       CAST(RANK() OVER (PARTITION BY state, category
                         ORDER BY total_sales DESC NULLS FIRST, total_quantity DESC NULLS FIRST) AS INTEGER) AS market_rank,
       CAST(total_sales AS DOUBLE)
           / NULLIF(CAST(SUM(total_sales) OVER (PARTITION BY state, category) AS DOUBLE), 0) AS market_share
FROM f
