-- Weekly share of receipts per state that include a delivery line.
SELECT CAST(date_trunc('week', transaction_date_local) AS DATE) AS week_start, state,
       CAST(COUNT(DISTINCT receipt_id) AS BIGINT) AS receipts,
       CAST(COUNT(DISTINCT CASE WHEN is_delivery = 1 THEN receipt_id END) AS BIGINT) AS delivery_receipts,
       CAST(COUNT(DISTINCT CASE WHEN is_delivery = 1 THEN receipt_id END) AS DOUBLE)
           / NULLIF(CAST(COUNT(DISTINCT receipt_id) AS DOUBLE), 0) AS delivery_share
FROM receipt_lines WHERE state IS NOT NULL
GROUP BY 1, 2
