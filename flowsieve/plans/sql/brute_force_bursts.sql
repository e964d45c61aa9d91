SELECT ip, max(n) AS peak_load, first(timestamp ORDER BY n DESC, timestamp) AS peak_at,
    count(*) AS n_denied
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY ip ORDER BY timestamp RANGE INTERVAL 59 SECOND PRECEDING) AS n
    FROM requests WHERE status IN (401, 403)
)
GROUP BY ip HAVING peak_load >= 10
