SELECT ip, count(DISTINCT line_id) AS n_errors, count(DISTINCT flow_id) AS n_flagged,
    count(DISTINCT flow_id) FILTER (abs(epoch_us(started_at) - epoch_us(timestamp)) <= 60000000)
        AS n_coinciding
FROM requests JOIN classified_captures ON ip = source_ip
WHERE status >= 400 AND is_alert
GROUP BY ip
