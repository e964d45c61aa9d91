SELECT other.model_id, feed_date,
    count(*) FILTER (now.is_alert AND other.is_alert) AS n_both,
    count(*) FILTER (now.is_alert AND NOT other.is_alert) AS n_gained,
    count(*) FILTER (NOT now.is_alert AND other.is_alert) AS n_lost,
    count(*) FILTER (NOT now.is_alert AND NOT other.is_alert) AS n_neither
FROM (SELECT DISTINCT record_id, feed_date, x, is_alert FROM classified_feed WHERE scorable) now
JOIN verdicts other USING (x)
WHERE NOT other.is_current
GROUP BY ALL
