-- Unlink actions per event day and source, over all events.
SELECT CAST(eventdatepst AS DATE) AS event_date, unlinksource, CAST(COUNT(*) AS BIGINT) AS unlink_events
FROM link_events WHERE action = 'Unlink'
GROUP BY 1, 2
