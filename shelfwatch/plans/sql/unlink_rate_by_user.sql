-- Per app user: links, unlinks and other actions since D-8, and the unlink share.
SELECT u.id AS user_id, u.name AS user_name,
       CAST(COUNT(CASE WHEN e.action = 'Link' THEN 1 END) AS BIGINT) AS link_count,
       CAST(COUNT(CASE WHEN e.action = 'Unlink' THEN 1 END) AS BIGINT) AS unlink_count,
       CAST(COUNT(CASE WHEN e.action IS NULL OR e.action NOT IN ('Link', 'Unlink') THEN 1 END) AS BIGINT) AS other_count,
       CAST(COUNT(CASE WHEN e.action = 'Unlink' THEN 1 END) AS DOUBLE)
           / NULLIF(CAST(COUNT(CASE WHEN e.action IN ('Link', 'Unlink') THEN 1 END) AS DOUBLE), 0) AS unlink_share
FROM link_events e JOIN app_users u ON e.userid = u.id
WHERE e.eventdatepst >= DATE '{as_of}' - 8
GROUP BY u.id, u.name
