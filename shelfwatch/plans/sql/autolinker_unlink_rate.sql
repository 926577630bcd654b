-- Per catalog category: listings auto-linked in [D-28, D+1) and how many were later unlinked.
WITH linked AS (
    SELECT DISTINCT imported_product_id, product_id, link_date_filled FROM listings
    WHERE contains(lower(linked_by), 'autolinker')
      AND link_date_filled >= DATE '{as_of}' - 28 AND link_date_filled < DATE '{as_of}' + 1
),
undone AS (
    SELECT DISTINCT l.imported_product_id FROM linked l
    JOIN link_events e ON e.importedproductid = l.imported_product_id
    WHERE e.action = 'Unlink' AND e.eventdatepst >= l.link_date_filled
)
SELECT p.category, CAST(COUNT(DISTINCT l.imported_product_id) AS BIGINT) AS autolinked,
       CAST(COUNT(DISTINCT u.imported_product_id) AS BIGINT) AS undone,
       CAST(COUNT(DISTINCT u.imported_product_id) AS DOUBLE)
           / NULLIF(CAST(COUNT(DISTINCT l.imported_product_id) AS DOUBLE), 0) AS undone_share
FROM linked l
LEFT JOIN undone u ON u.imported_product_id = l.imported_product_id
LEFT JOIN products p ON p.product_id = l.product_id
GROUP BY p.category
