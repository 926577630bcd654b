-- Every unlink action with listing, store, user and catalog detail, over all dates.
SELECT u.name AS user_name, e.action, e.eventdatepst, e.unlinksource, e.importedproductid, s.state,
       l.name AS imported_product_name, l.vendor AS ip_vendor, l.product_type AS ip_product_type,
       l.category AS ip_category, l.brand AS ip_brand, l.unit AS ip_unit, l.link_date, l.linked_by,
       p.product AS catalog_product, b.name AS catalog_brand, p.primary_trait_value,
       p.category AS catalog_category, p.segment AS catalog_segment,
       CAST(CASE WHEN l.link_date < e.eventdatepst THEN 1 ELSE 0 END AS INTEGER) AS link_first_flag
FROM link_events e
JOIN listings l ON e.importedproductid = l.imported_product_id
LEFT JOIN products p ON e.productid = p.product_id
JOIN app_users u ON e.userid = u.id
LEFT JOIN brands b ON b.brand_id = p.brand_id
JOIN stores s ON l.store_id = s.store_id
WHERE e.action = 'Unlink' 

