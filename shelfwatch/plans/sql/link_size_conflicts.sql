-- Linked listings whose package weight differs from their product's by more than 1.5 % of the larger.
WITH texts AS (
    SELECT DISTINCT l.imported_product_id, l.store_id, l.product_id, l.unit,
           CASE WHEN lower(trim(l.unit)) = 'eighth' THEN '1/8oz' ELSE lower(regexp_replace(l.unit, '\s', '', 'g')) END AS own,
           p.primary_trait_value_number AS number, lower(trim(p.primary_trait_name)) AS trait
    FROM listings l JOIN products p USING (product_id)
),
parts AS (
    SELECT *, regexp_extract(own, '^(.*?)(mg|g|oz)$', 1) AS amount, regexp_extract(own, '^(.*?)(mg|g|oz)$', 2) AS measure
    FROM texts
),
numbers AS (
    SELECT *,
           CASE WHEN regexp_full_match(amount, '\d*\.?\d+') THEN CAST(amount AS DOUBLE)
                WHEN regexp_full_match(amount, '\d+/\d+')
                    THEN CAST(split_part(amount, '/', 1) AS DOUBLE) / nullif(CAST(split_part(amount, '/', 2) AS DOUBLE), 0)
           END AS own_number
    FROM parts
),
weights AS (
    SELECT imported_product_id, store_id, product_id, unit,
           CASE measure WHEN 'mg' THEN own_number / 1000 WHEN 'g' THEN own_number WHEN 'oz' THEN own_number * 28 END AS listing_grams,
           CASE trait WHEN 'mg' THEN CAST(number AS DOUBLE) / 1000 WHEN 'g' THEN CAST(number AS DOUBLE) WHEN 'oz' THEN CAST(number AS DOUBLE) * 28 END
               AS product_grams
    FROM numbers
)
SELECT * FROM weights
WHERE listing_grams > 0 AND product_grams > 0
  AND round(abs(listing_grams - product_grams) / greatest(listing_grams, product_grams), 12) > 0.015
