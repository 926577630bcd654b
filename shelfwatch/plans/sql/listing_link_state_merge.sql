-- The stored latest event per listing equals the latest event over all events.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY importedproductid ORDER BY eventdatepst DESC, id DESC) AS rn
    FROM link_events
)
SELECT importedproductid, id AS last_event_id, action AS last_action, eventdatepst AS last_event_time,
       productid AS last_productid, userid AS last_userid
FROM ranked WHERE rn = 1
