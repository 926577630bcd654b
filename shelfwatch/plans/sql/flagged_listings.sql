-- Listings flagged since D-7 by reviewers outside the internal domain, newest first.
SELECT s.state, l.name AS product_name, l.brand, l.vendor, l.category, l.product_type, l.unit,
       l.flagged_date, l.flag_comments, l.flagged_by,
       '{url_prefix}' || CAST(l.imported_product_id AS VARCHAR) AS link_to_imported_product,
       l.imported_product_id, l.store_id, l.flagged
FROM listings l
JOIN stores s ON l.store_id = s.store_id
WHERE l.flagged = TRUE
  AND CAST(l.flagged_date AS DATE) > DATE '{as_of}' - 8
  AND NOT contains(lower(l.flagged_by), lower('{internal_domain}'))
ORDER BY l.flagged_date DESC
