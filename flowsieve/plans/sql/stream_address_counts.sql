SELECT ip, count(*) AS ip_count, count(*) FILTER (status >= 400) AS n_errors,
    min(timestamp) AS first_seen, max(timestamp) AS last_seen,
    first(status ORDER BY timestamp DESC, line_id DESC) AS last_status
FROM requests GROUP BY ip
