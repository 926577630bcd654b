-- Brands whose market share moved past a tier threshold between the prior and current week.
WITH base AS (
    SELECT d.state, p.category, p.brand, d.sold_on, d.sales, d.quantity
    FROM daily_product_sales d
    JOIN dim_product p ON d.insights_product_key = p.insights_product_key
    WHERE p.brand <> 'House Brand'
),
cur AS (
    SELECT state, category, brand, SUM(sales) AS s, SUM(quantity) AS q
    FROM base WHERE sold_on >= DATE '{as_of}' - 7
    GROUP BY state, category, brand
),
pri AS (
    SELECT state, category, brand, SUM(sales) AS s, SUM(quantity) AS q
    FROM base WHERE sold_on >= DATE '{as_of}' - 14 AND sold_on < DATE '{as_of}' - 7
    GROUP BY state, category, brand
),
cur_r AS (
    SELECT *, CAST(s AS DOUBLE) / NULLIF(CAST(SUM(s) OVER (PARTITION BY state, category) AS DOUBLE), 0) AS share,
           RANK() OVER (PARTITION BY state, category ORDER BY s DESC NULLS FIRST, q DESC NULLS FIRST) AS rnk
    FROM cur
),
pri_r AS (
    SELECT *, CAST(s AS DOUBLE) / NULLIF(CAST(SUM(s) OVER (PARTITION BY state, category) AS DOUBLE), 0) AS share,
           RANK() OVER (PARTITION BY state, category ORDER BY s DESC NULLS FIRST, q DESC NULLS FIRST) AS rnk
    FROM pri
),
paired AS (
    SELECT c.state, c.category, c.brand, c.s AS cs, c.q AS cq, c.share AS cshare, c.rnk AS crnk,
           p.s AS ps, p.share AS pshare, p.rnk AS prnk, c.share - p.share AS chg
    FROM cur_r c
    JOIN pri_r p ON c.state IS NOT DISTINCT FROM p.state AND c.category IS NOT DISTINCT FROM p.category
                AND c.brand = p.brand
),
alerts AS (
    SELECT * FROM paired
    WHERE (category IN ('Flower', 'Edible', 'Pre-Roll', 'Concentrates', 'Vapor Pens')
           AND ((ABS(ROUND(chg, 12)) >= 0.05 AND prnk <= 10) OR (ABS(ROUND(chg, 12)) >= 0.10 AND prnk <= 30)))
       OR (category IN ('Oil', 'Tincture & Sublingual', 'Topical', 'Beverage', 'Capsules')
           AND ABS(ROUND(chg, 12)) >= 0.10 AND prnk <= 10)
),
span AS (
    SELECT d.state, p.category, p.brand, MIN(d.sold_on) AS first_sale, MAX(d.sold_on) AS last_sale
    FROM daily_product_sales d
    JOIN dim_product p ON d.insights_product_key = p.insights_product_key
    GROUP BY d.state, p.category, p.brand
)
SELECT DATE '{as_of}' AS week, a.state, a.category, a.brand, CAST(a.cs AS DECIMAL(38,4)) AS current_sales,
       CAST(a.cq AS BIGINT) AS current_quantity, a.cshare AS current_brand_category_share,
       a.chg AS brand_category_share_change,
       CAST(a.cs AS DOUBLE) / NULLIF(CAST(a.cq AS DOUBLE), 0) AS current_aip,
       sp.first_sale, sp.last_sale
FROM alerts a
JOIN span sp ON a.state = sp.state AND a.category = sp.category AND a.brand = sp.brand
ORDER BY ABS(a.chg) DESC
