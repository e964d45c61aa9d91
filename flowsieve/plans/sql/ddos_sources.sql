SELECT *, row_number() OVER (ORDER BY n_flagged DESC, source_ip) AS rank
FROM (
    SELECT source_ip, count(*) FILTER (is_alert) AS n_flagged, count(*) AS n_flows,
        count(DISTINCT destination_ip) FILTER (is_alert) AS n_targets,
        min(started_at) FILTER (is_alert) AS first_flagged,
        max(started_at) FILTER (is_alert) AS last_flagged
    FROM classified_captures WHERE source_ip IS NOT NULL GROUP BY source_ip
)
WHERE n_flagged > 0
