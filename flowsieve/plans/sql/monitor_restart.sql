SELECT record_id, file_name, count(*) AS n_alerts
FROM classified_feed WHERE complete AND is_alert
GROUP BY ALL
