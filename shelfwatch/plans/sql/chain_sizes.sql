-- Active and all stores per company with at least one active store.
SELECT company_id,
       CAST(COUNT(DISTINCT CASE WHEN active = 1 THEN store_id END) AS BIGINT) AS num_stores_in_chain,
       CAST(COUNT(DISTINCT store_id) AS BIGINT) AS total_stores
FROM stores WHERE company_id IS NOT NULL
GROUP BY company_id
HAVING COUNT(DISTINCT CASE WHEN active = 1 THEN store_id END) > 0
