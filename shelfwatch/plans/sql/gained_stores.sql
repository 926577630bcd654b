-- Stores selling an alerted brand in its alerted state this week but not the prior week.
WITH alerts AS (
{brand_share_alerts}
),
triples AS (SELECT DISTINCT state, category, brand FROM alerts),
lines AS (
    SELECT t.state, t.brand, r.store_id, r.transaction_date_local AS ts, r.base_price - r.discount AS net
    FROM receipt_lines r
    JOIN dim_product p ON r.insights_product_key = p.insights_product_key
    JOIN triples t ON t.category = p.category AND t.brand = p.brand AND t.state = r.state
    WHERE r.exclude_from_insights <> 1 AND r.store_id IS NOT NULL
),
cur_stores AS (
    SELECT state, brand, store_id, SUM(net) AS amount FROM lines
    WHERE ts >= DATE '{as_of}' - 7 GROUP BY state, brand, store_id
),
pri_stores AS (
    SELECT state, brand, store_id, SUM(net) AS amount FROM lines
    WHERE ts >= DATE '{as_of}' - 14 AND ts < DATE '{as_of}' - 7 GROUP BY state, brand, store_id
)
SELECT a.state, a.brand, a.store_id, CAST(a.amount AS DECIMAL(38,4)) AS new_sales
FROM cur_stores a
WHERE NOT EXISTS (SELECT 1 FROM pri_stores b WHERE b.state = a.state AND b.brand = a.brand AND b.store_id = a.store_id)
ORDER BY a.state, a.brand
