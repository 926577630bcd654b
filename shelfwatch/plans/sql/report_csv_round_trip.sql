-- The flagged listings as read back from their CSV export: empty strings come back as NULL.
SELECT NULLIF(s.state, '') AS state, NULLIF(l.name, '') AS product_name, NULLIF(l.brand, '') AS brand,
       NULLIF(l.vendor, '') AS vendor, NULLIF(l.category, '') AS category,
       NULLIF(l.product_type, '') AS product_type, NULLIF(l.unit, '') AS unit,
       l.flagged_date, NULLIF(l.flag_comments, '') AS flag_comments, NULLIF(l.flagged_by, '') AS flagged_by,
       '{url_prefix}' || CAST(l.imported_product_id AS VARCHAR) AS link_to_imported_product,
       l.imported_product_id, l.store_id, l.flagged
FROM listings l
JOIN stores s ON l.store_id = s.store_id
WHERE l.flagged = TRUE
  AND CAST(l.flagged_date AS DATE) > DATE '{as_of}' - 8
  AND NOT contains(lower(l.flagged_by), lower('{internal_domain}'))
