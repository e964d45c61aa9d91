SELECT site, request_date, count(*) AS n_requests, count(*) FILTER (failed) AS n_errors,
    first(ip ORDER BY by_ip DESC, ip) FILTER (failed) AS primary_suspect,
    coalesce(max(by_ip) FILTER (failed), 0) AS suspect_errors,
    first(status ORDER BY by_status DESC, status) FILTER (failed) AS top_error_status
FROM (
    SELECT *, count(*) OVER (PARTITION BY site, request_date, failed, ip) AS by_ip,
        count(*) OVER (PARTITION BY site, request_date, status) AS by_status
    FROM (SELECT *, CAST(timestamp AS DATE) AS request_date, status >= 400 AS failed FROM requests)
)
GROUP BY site, request_date
