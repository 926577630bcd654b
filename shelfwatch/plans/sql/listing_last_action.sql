-- Latest event per listing (greatest time, then id) with its event counts.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY importedproductid ORDER BY eventdatepst DESC, id DESC) AS rn,
           COUNT(*) OVER (PARTITION BY importedproductid) AS event_count,
           COUNT(CASE WHEN action = 'Unlink' THEN 1 END) OVER (PARTITION BY importedproductid) AS unlink_count
    FROM link_events
)
SELECT importedproductid, id AS last_event_id, action AS last_action, eventdatepst AS last_event_time,
       productid AS last_productid, userid AS last_userid,
       CAST(event_count AS BIGINT) AS event_count, CAST(unlink_count AS BIGINT) AS unlink_count
FROM ranked WHERE rn = 1
