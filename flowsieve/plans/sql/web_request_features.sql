SELECT line_id, ip, count(*) OVER (PARTITION BY ip) AS ip_count,
    CAST(status >= 400 AS INT) AS error_flag
FROM requests
