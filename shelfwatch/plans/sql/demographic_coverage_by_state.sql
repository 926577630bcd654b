-- Weekly share of receipts per state carrying a known shopper with gender M or F and a birth date.
SELECT CAST(date_trunc('week', r.transaction_date_local) AS DATE) AS week_start, r.state,
       CAST(COUNT(DISTINCT r.receipt_id) AS BIGINT) AS receipts,
       CAST(COUNT(DISTINCT CASE WHEN c.customer_key IS NOT NULL THEN r.receipt_id END) AS BIGINT) AS known_receipts,
       CAST(COUNT(DISTINCT CASE WHEN c.gender IN ('M', 'F') AND c.dob IS NOT NULL THEN r.receipt_id END) AS BIGINT)
           AS demographic_receipts,
       CAST(COUNT(DISTINCT CASE WHEN c.gender IN ('M', 'F') AND c.dob IS NOT NULL THEN r.receipt_id END) AS DOUBLE)
           / NULLIF(CAST(COUNT(DISTINCT r.receipt_id) AS DOUBLE), 0) AS demographic_share
FROM receipt_lines r LEFT JOIN shoppers c ON r.customer_key = c.customer_key
WHERE r.state IS NOT NULL
GROUP BY 1, 2
