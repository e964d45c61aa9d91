WITH timed AS (SELECT *, date_trunc('minute', started_at) AS minute_start FROM classified_captures)
SELECT minute_start, count(*) FILTER (is_alert) AS n_flagged,
    count(DISTINCT source_ip) FILTER (is_alert) AS n_sources, count(flow_id) AS n_flows
FROM (
    SELECT unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE))
        AS minute_start
    FROM timed WHERE is_alert
)
LEFT JOIN timed USING (minute_start)
GROUP BY minute_start
