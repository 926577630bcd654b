-- The product each listing was linked to at the end of the run date: last snapshot, then the latest event since.
WITH since AS (SELECT MAX(snapshot_date) AS day FROM listing_snapshots WHERE snapshot_date <= DATE '{as_of}'),
base AS (
    SELECT imported_product_id, MAX(product_id) AS product_id
    FROM listing_snapshots WHERE snapshot_date = (SELECT day FROM since) GROUP BY imported_product_id
),
latest AS (
    SELECT * FROM link_events
    WHERE action IN ('Link', 'Unlink') AND eventdatepst < DATE '{as_of}' + 1
      AND eventdatepst >= COALESCE((SELECT day FROM since), DATE '0001-01-01')
    QUALIFY ROW_NUMBER() OVER (PARTITION BY importedproductid ORDER BY eventdatepst DESC, id DESC) = 1
),
state AS (
    SELECT COALESCE(b.imported_product_id, e.importedproductid) AS imported_product_id,
           CASE WHEN e.id IS NULL THEN b.product_id WHEN e.action = 'Link' THEN e.productid END AS product_id,
           e.eventdatepst AS last_event_time
    FROM base b FULL JOIN latest e ON e.importedproductid = b.imported_product_id
)
SELECT imported_product_id, product_id, product_id IS NOT NULL AS linked, last_event_time FROM state
