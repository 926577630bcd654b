-- What each product of an alerted brand added to the brand's change in share of its market.
WITH alerts AS (
{brand_share_alerts}
),
sold AS (
    SELECT d.state, p.category, p.brand, d.insights_product_key,
           SUM(d.sales) FILTER (d.sold_on >= DATE '{as_of}' - 7) AS cur, SUM(d.sales) FILTER (d.sold_on < DATE '{as_of}' - 7) AS pri
    FROM daily_product_sales d JOIN dim_product p ON p.insights_product_key = d.insights_product_key
    WHERE p.brand <> 'House Brand' AND d.sold_on >= DATE '{as_of}' - 14
    GROUP BY ALL
),
market AS (SELECT state, category, SUM(cur) AS cur, SUM(pri) AS pri FROM sold GROUP BY state, category)
SELECT s.state, s.category, s.brand, s.insights_product_key,
       CAST(COALESCE(s.pri, 0) AS DECIMAL(38,4)) AS prior_sales, CAST(COALESCE(s.cur, 0) AS DECIMAL(38,4)) AS current_sales,
       CAST(COALESCE(s.cur, 0) AS DOUBLE) / CAST(m.cur AS DOUBLE) - CAST(COALESCE(s.pri, 0) AS DOUBLE) / CAST(m.pri AS DOUBLE) AS contribution
FROM sold s
JOIN alerts a ON a.state = s.state AND a.category = s.category AND a.brand = s.brand
JOIN market m ON m.state = s.state AND m.category = s.category
