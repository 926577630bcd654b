-- Per state: flagged listings, those flagged since D-7, and the oldest flag.
SELECT s.state, CAST(COUNT(DISTINCT l.imported_product_id) AS BIGINT) AS flagged_listings,
       CAST(COUNT(DISTINCT CASE WHEN l.flagged_date >= DATE '{as_of}' - 7 THEN l.imported_product_id END) AS BIGINT)
           AS flagged_last_week,
       MIN(l.flagged_date) AS oldest_flag
FROM listings l JOIN stores s ON l.store_id = s.store_id
WHERE l.flagged = TRUE
GROUP BY s.state
