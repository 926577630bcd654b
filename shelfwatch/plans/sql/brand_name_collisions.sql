-- Brand names held by two or more brand ids, ids ascending.
WITH ids AS (SELECT DISTINCT name, brand_id FROM dim_brand WHERE name IS NOT NULL)
SELECT name, CAST(COUNT(*) AS BIGINT) AS id_count,
       string_agg(CAST(brand_id AS VARCHAR), ', ' ORDER BY brand_id) AS brand_ids
FROM ids GROUP BY name HAVING COUNT(*) > 1
