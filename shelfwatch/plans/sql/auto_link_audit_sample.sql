-- The 100 recent automatic links with the smallest MD5 of '<D>:<listing id>'.
SELECT * FROM (
SELECT l.imported_product_id, l.name AS pos_product_name, l.category AS pos_category,
       c.category AS predicted_category, l.brand AS pos_brand, l.vendor AS pos_vendor,
       l.unit AS pos_package_size, p.product AS tagged_product_name, p.category AS tagged_category,
       p.original_brand_id AS tagged_brand,
       CAST(p.primary_trait_value_number AS VARCHAR) || ' ' || p.primary_trait_name AS tagged_package_size,
       l.linked_by, l.link_date_filled
FROM listings l
JOIN categories c ON l.predicted_category_id = c.category_id
JOIN products p ON l.product_id = p.product_id
WHERE contains(lower(l.linked_by), 'autolinker')
  AND l.link_date_filled >= DATE '{as_of}' - 7
) population
ORDER BY md5('{as_of}:' || CAST(imported_product_id AS VARCHAR)), imported_product_id
LIMIT 100
