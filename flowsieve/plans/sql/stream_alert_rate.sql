SELECT time_bucket(INTERVAL 15 MINUTE, written_at) - to_minutes(back) AS window_start,
    count(*) AS n_rows, count(*) FILTER (scorable) AS n_scorable,
    count(*) FILTER (is_alert) AS n_flagged, n_flagged / nullif(n_scorable, 0) AS alert_rate
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM classified_feed)
GROUP BY window_start
