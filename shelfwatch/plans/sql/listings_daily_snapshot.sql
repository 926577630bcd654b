-- Every distinct listing row once, stamped with the snapshot date D.
SELECT DISTINCT DATE '{as_of}' AS snapshot_date, imported_product_id, store_id, product_id, predicted_category_id, name, vendor, product_type, category, brand, unit, link_date, linked_by, link_date_filled, flagged, flagged_date, flag_comments, flagged_by FROM listings
