-- Per store: first sale time, calendar days from creation to it, and lines predating creation.
SELECT s.store_id, s.date_created, MIN(r.transaction_date_local) AS first_sale_time,
       CAST(date_diff('day', CAST(s.date_created AS DATE), CAST(MIN(r.transaction_date_local) AS DATE)) AS INTEGER)
           AS lag_days,
       CAST(COUNT(CASE WHEN r.transaction_date_local < s.date_created THEN 1 END) AS BIGINT) AS lines_before_created
FROM stores s
LEFT JOIN receipt_lines r ON r.store_id = s.store_id
WHERE s.date_created IS NOT NULL
GROUP BY s.store_id, s.date_created
