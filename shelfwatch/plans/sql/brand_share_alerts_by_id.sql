-- Brand share alerts over products that carry a brand id, with the id in place of the name.
WITH dim_product AS (
    SELECT p.insights_product_key, p.category, CAST(b.brand_id AS VARCHAR) AS brand
    FROM dim_product p JOIN dim_product_brand b ON b.insights_product_key = p.insights_product_key
    WHERE p.brand <> 'House Brand' AND b.brand_id IS NOT NULL
),
alerts AS (
{brand_share_alerts}
)
SELECT a.week, a.state, a.category, CAST(a.brand AS BIGINT) AS brand_id, d.name AS brand, a.current_sales, a.current_quantity,
       a.current_brand_category_share, a.brand_category_share_change, a.current_aip, a.first_sale, a.last_sale
FROM alerts a LEFT JOIN dim_brand d ON d.brand_id = CAST(a.brand AS BIGINT)
