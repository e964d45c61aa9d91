WITH marked AS (
    SELECT ip, timestamp, status,
        timestamp > lag(timestamp) OVER (PARTITION BY ip ORDER BY timestamp) + INTERVAL 300 SECOND
            AS opens
    FROM requests WHERE status >= 400
)
SELECT ip, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS n_errors,
    count(*) FILTER (status IN (401, 403)) AS n_denied,
    count(*) FILTER (status = 404) AS n_not_found
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip ORDER BY timestamp) AS session_no
    FROM marked
)
GROUP BY ip, session_no
