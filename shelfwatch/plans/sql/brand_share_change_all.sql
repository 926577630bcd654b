-- Week-over-week share change of every brand present in both weeks of its market.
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
)
SELECT state, category, brand, CAST(ps AS DECIMAL(38,4)) AS prior_sales, CAST(cs AS DECIMAL(38,4)) AS current_sales,
       pshare AS prior_share, cshare AS current_share, chg AS share_change,
       CAST(prnk AS INTEGER) AS prior_rank, CAST(crnk AS INTEGER) AS current_rank
FROM paired
