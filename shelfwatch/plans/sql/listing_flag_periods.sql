-- Stretches of successive snapshots in which a listing was flagged: a run starts where the snapshot before shows no flag.
WITH dates AS (
    SELECT day, LAG(day) OVER (ORDER BY day) AS before, LEAD(day) OVER (ORDER BY day) AS after
    FROM (SELECT DISTINCT snapshot_date AS day FROM listing_snapshots)
),
flags AS (
    SELECT imported_product_id AS id, snapshot_date AS day, MIN(flagged_date) AS flagged_date
    FROM listing_snapshots WHERE flagged GROUP BY ALL
),
marked AS (
    SELECT f.*, d.after, CASE WHEN LAG(f.day) OVER (PARTITION BY f.id ORDER BY f.day) = d.before THEN 0 ELSE 1 END AS starts
    FROM flags f JOIN dates d ON d.day = f.day
),
runs AS (SELECT *, SUM(starts) OVER (PARTITION BY id ORDER BY day) AS run FROM marked)
SELECT id AS imported_product_id, MIN(day) AS first_seen, MAX(day) AS last_seen, (LIST(after ORDER BY day DESC))[1] AS cleared_by,
       MIN(flagged_date) AS flagged_date
FROM runs GROUP BY id, run
