-- Products of one brand, category and size connected by names that share 80 % of their words.
WITH RECURSIVE named AS (
    SELECT *, list_distinct(list_transform(regexp_extract_all(coalesce(product, ''), '[\p{{L}}\p{{N}}]+'), lambda w: lower(w))) AS words
    FROM products
),
pairs AS (
    SELECT a.product_id AS a, b.product_id AS b
    FROM named a JOIN named b
      ON a.brand_id = b.brand_id AND a.product_id <> b.product_id
     AND a.category IS NOT DISTINCT FROM b.category
     AND a.primary_trait_value_number IS NOT DISTINCT FROM b.primary_trait_value_number
     AND a.primary_trait_name IS NOT DISTINCT FROM b.primary_trait_name
    WHERE len(a.words) > 0 AND len(b.words) > 0
      AND len(list_intersect(a.words, b.words)) / CAST(len(list_distinct(a.words || b.words)) AS DOUBLE) >= 0.8
),
reached AS (
    SELECT DISTINCT a AS product_id, a AS other FROM pairs
    UNION
    SELECT r.product_id, p.b FROM reached r JOIN pairs p ON r.other = p.a
),
groups AS (SELECT product_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY product_id),
counted AS (
    SELECT g.*, (SELECT count(DISTINCT imported_product_id) FROM listings l WHERE l.product_id = g.product_id) AS listings
    FROM groups g
)
SELECT product_id, group_id, group_size, listings,
       first_value(product_id) OVER (PARTITION BY group_id ORDER BY listings DESC, product_id) AS keep_product_id
FROM counted
