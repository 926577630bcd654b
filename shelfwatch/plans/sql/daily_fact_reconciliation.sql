-- Daily product fact against receipt lines per (state, product, day) over [D-28, D).
WITH fact AS (
    SELECT state, insights_product_key, sold_on, SUM(sales) AS fact_sales, COUNT(*) AS fact_rows
    FROM daily_product_sales WHERE sold_on >= DATE '{as_of}' - 28 AND sold_on < DATE '{as_of}'
    GROUP BY 1, 2, 3
),
lines AS (
    SELECT state, insights_product_key, CAST(transaction_date_local AS DATE) AS sold_on,
           SUM(base_price - discount) AS line_sales, COUNT(*) AS line_rows
    FROM receipt_lines
    WHERE state IS NOT NULL AND transaction_date_local >= DATE '{as_of}' - 28
      AND transaction_date_local < DATE '{as_of}'
    GROUP BY 1, 2, 3
)
SELECT COALESCE(f.state, l.state) AS state, COALESCE(f.insights_product_key, l.insights_product_key) AS insights_product_key,
       COALESCE(f.sold_on, l.sold_on) AS sold_on,
       CAST(f.fact_sales AS DECIMAL(38,4)) AS fact_sales, CAST(f.fact_rows AS BIGINT) AS fact_rows,
       CAST(l.line_sales AS DECIMAL(38,4)) AS line_sales, CAST(l.line_rows AS BIGINT) AS line_rows,
       CAST(COALESCE(f.fact_sales, 0) - COALESCE(l.line_sales, 0) AS DECIMAL(38,4)) AS sales_gap
FROM fact f FULL OUTER JOIN lines l
  ON f.state = l.state AND f.insights_product_key = l.insights_product_key AND f.sold_on = l.sold_on
