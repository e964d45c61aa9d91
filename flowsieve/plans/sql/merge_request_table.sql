SELECT file_name, line_no, line_id, ip, timestamp, method, url, status, size, user_agent
FROM requests
QUALIFY row_number() OVER (
    PARTITION BY file_name, line_no ORDER BY received_at DESC, line_id DESC) = 1
