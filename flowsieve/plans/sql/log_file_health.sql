SELECT l.file_name, count(*) AS n_lines, count(r.line_id) AS n_requests,
    count(*) - count(DISTINCT l.line_no) AS n_reshipped,
    max(l.line_no) - min(l.line_no) + 1 - count(DISTINCT l.line_no) AS n_missing,
    count(*) FILTER (l.received_at > r.timestamp + INTERVAL 600 SECOND) AS n_late,
    min(r.timestamp) AS first_request, max(r.timestamp) AS last_request
FROM access_log l LEFT JOIN requests r ON l.line_id = r.line_id
GROUP BY ALL
