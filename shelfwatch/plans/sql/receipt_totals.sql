-- One row per receipt: smallest store and shopper, first time, lines, net total, delivery.
SELECT receipt_id, MIN(store_id) AS store_id, MIN(customer_key) AS customer_key,
       MIN(transaction_date_local) AS first_time, CAST(COUNT(*) AS BIGINT) AS line_count,
       CAST(SUM(base_price - discount) AS DECIMAL(38,4)) AS net_total,
       CASE WHEN MAX(CASE WHEN is_delivery = 1 THEN 1 ELSE 0 END) = 1 THEN TRUE
            WHEN MAX(CASE WHEN is_delivery = 0 THEN 1 ELSE 0 END) = 1 THEN FALSE END AS is_delivery
FROM receipt_lines GROUP BY receipt_id
