-- Trailing-month figures per (line state, company, store) from lines of known shoppers.
SELECT r.state, r.company_id, r.store_id,
       CAST(SUM(r.base_price - r.discount) AS DECIMAL(38,4)) AS store_sales,
       CAST(COUNT(DISTINCT CAST(r.transaction_date_local AS DATE)) AS BIGINT) AS num_days,
       CAST(COUNT(DISTINCT r.receipt_id) AS BIGINT) AS num_trxns,
       CAST(COUNT(DISTINCT CASE WHEN r.is_delivery = 1 THEN r.receipt_id END) AS BIGINT) AS delivery_trxns,
       CAST(COUNT(DISTINCT CASE WHEN c.gender IN ('M', 'F') AND c.dob IS NOT NULL THEN r.receipt_id END) AS BIGINT)
           AS demographics_trxns
FROM receipt_lines r
JOIN shoppers c ON r.customer_key = c.customer_key
WHERE r.transaction_date_local BETWEEN DATE '{as_of}' - 30 AND DATE '{as_of}' - 1
GROUP BY r.state, r.company_id, r.store_id
