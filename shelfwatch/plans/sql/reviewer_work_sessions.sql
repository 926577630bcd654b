-- Each user's work sessions: a new session starts after more than 30 idle minutes.
WITH e AS (SELECT userid, eventdatepst, action FROM link_events WHERE userid IS NOT NULL),
t AS (SELECT *, LAG(eventdatepst) OVER (PARTITION BY userid ORDER BY eventdatepst) AS prev FROM e),
s AS (
    SELECT *, SUM(CASE WHEN prev IS NULL OR eventdatepst - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY userid ORDER BY eventdatepst) AS sid
    FROM t
)
SELECT userid, MIN(eventdatepst) AS session_start, MAX(eventdatepst) AS session_end,
       CAST(COUNT(*) AS BIGINT) AS event_count,
       CAST(COUNT(CASE WHEN action = 'Unlink' THEN 1 END) AS BIGINT) AS unlink_count
FROM s GROUP BY userid, sid
