-- Weekly unlinks per source with the distinct listings and users involved.
SELECT CAST(date_trunc('week', eventdatepst) AS DATE) AS week_start, unlinksource,
       CAST(COUNT(*) AS BIGINT) AS unlink_events,
       CAST(COUNT(DISTINCT importedproductid) AS BIGINT) AS listings,
       CAST(COUNT(DISTINCT userid) AS BIGINT) AS users
FROM link_events WHERE action = 'Unlink'
GROUP BY 1, 2
