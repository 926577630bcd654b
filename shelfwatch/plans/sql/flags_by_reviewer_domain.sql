-- Weekly flagged listings per reviewer mail domain (text after the last @, trimmed, lower-case).
SELECT CAST(date_trunc('week', flagged_date) AS DATE) AS week_start,
       CASE WHEN contains(flagged_by, '@') THEN lower(trim(split_part(flagged_by, '@', -1))) END AS domain,
       CAST(COUNT(DISTINCT imported_product_id) AS BIGINT) AS flagged_listings
FROM listings WHERE flagged = TRUE AND flagged_date IS NOT NULL
GROUP BY 1, 2
