SELECT line_id, ip, timestamp, method, url, status, size, user_agent FROM requests
