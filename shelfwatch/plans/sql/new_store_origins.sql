-- For each new store, where its shoppers bought last before they first bought there.
WITH lines AS (
    SELECT l.customer_key, l.store_id, l.transaction_date_local AS at
    FROM receipt_lines l JOIN shoppers s ON s.customer_key = l.customer_key
    WHERE l.store_id IS NOT NULL AND l.transaction_date_local < DATE '{as_of}'
),
firsts AS (
    SELECT l.store_id, l.customer_key, MIN(l.at) AS first
    FROM lines l JOIN stores s ON s.store_id = l.store_id
    WHERE s.active = 1 AND s.date_created >= DATE '{as_of}' - 7 AND s.date_created <= DATE '{as_of}' - 1
    GROUP BY l.store_id, l.customer_key
),
origins AS (
    SELECT f.store_id, f.customer_key,
           (SELECT l.store_id FROM lines l WHERE l.customer_key = f.customer_key AND l.at < f.first ORDER BY l.at DESC, l.store_id LIMIT 1) AS origin
    FROM firsts f
)
SELECT store_id, origin AS origin_store_id, COUNT(*) AS shoppers,
       COUNT(*) / CAST(SUM(COUNT(*)) OVER (PARTITION BY store_id) AS DOUBLE) AS share
FROM origins GROUP BY store_id, origin
