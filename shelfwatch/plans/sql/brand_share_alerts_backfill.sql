-- Brand share alerts for run dates D-28, D-21, ..., D, each seeing only days up to its own date.
WITH runs AS (
    SELECT CAST(d AS DATE) AS week FROM range(DATE '{as_of}' - 28, DATE '{as_of}' + 1, INTERVAL 7 DAY) t(d)
),
base AS (
    SELECT d.state, p.category, p.brand, d.sold_on, d.sales, d.quantity
    FROM daily_product_sales d
    JOIN dim_product p ON d.insights_product_key = p.insights_product_key
    WHERE p.brand <> 'House Brand'
),
cur AS (
    SELECT u.week, b.state, b.category, b.brand, SUM(b.sales) AS s, SUM(b.quantity) AS q
    FROM base b JOIN runs u ON b.sold_on >= u.week - 7 AND b.sold_on <= u.week
    GROUP BY u.week, b.state, b.category, b.brand
),
pri AS (
    SELECT u.week, b.state, b.category, b.brand, SUM(b.sales) AS s, SUM(b.quantity) AS q
    FROM base b JOIN runs u ON b.sold_on >= u.week - 14 AND b.sold_on < u.week - 7
    GROUP BY u.week, b.state, b.category, b.brand
),
cur_r AS (
    SELECT *, CAST(s AS DOUBLE) / NULLIF(CAST(SUM(s) OVER (PARTITION BY week, state, category) AS DOUBLE), 0) AS share,
           RANK() OVER (PARTITION BY week, state, category ORDER BY s DESC NULLS FIRST, q DESC NULLS FIRST) AS rnk
    FROM cur
),
pri_r AS (
    SELECT *, CAST(s AS DOUBLE) / NULLIF(CAST(SUM(s) OVER (PARTITION BY week, state, category) AS DOUBLE), 0) AS share,
           RANK() OVER (PARTITION BY week, state, category ORDER BY s DESC NULLS FIRST, q DESC NULLS FIRST) AS rnk
    FROM pri
),
paired AS (
    SELECT c.week, c.state, c.category, c.brand, c.s AS cs, c.q AS cq, c.share AS cshare,
           p.rnk AS prnk, c.share - p.share AS chg
    FROM cur_r c
    JOIN pri_r p ON c.week = p.week AND c.state IS NOT DISTINCT FROM p.state
                AND c.category IS NOT DISTINCT FROM p.category AND c.brand = p.brand
),
alerts AS (
    SELECT * FROM paired
    WHERE (category IN ('Flower', 'Edible', 'Pre-Roll', 'Concentrates', 'Vapor Pens')
           AND ((ABS(ROUND(chg, 12)) >= 0.05 AND prnk <= 10) OR (ABS(ROUND(chg, 12)) >= 0.10 AND prnk <= 30)))
       OR (category IN ('Oil', 'Tincture & Sublingual', 'Topical', 'Beverage', 'Capsules')
           AND ABS(ROUND(chg, 12)) >= 0.10 AND prnk <= 10)
),
span AS (
    SELECT u.week, d.state, p.category, p.brand, MIN(d.sold_on) AS first_sale, MAX(d.sold_on) AS last_sale
    FROM daily_product_sales d
    JOIN dim_product p ON d.insights_product_key = p.insights_product_key
    JOIN runs u ON d.sold_on <= u.week
    GROUP BY u.week, d.state, p.category, p.brand
)
SELECT a.week, a.state, a.category, a.brand, CAST(a.cs AS DECIMAL(38,4)) AS current_sales,
       CAST(a.cq AS BIGINT) AS current_quantity, a.cshare AS current_brand_category_share,
       a.chg AS brand_category_share_change,
       CAST(a.cs AS DOUBLE) / NULLIF(CAST(a.cq AS DOUBLE), 0) AS current_aip, sp.first_sale, sp.last_sale
FROM alerts a
JOIN span sp ON a.week = sp.week AND a.state = sp.state AND a.category = sp.category AND a.brand = sp.brand
