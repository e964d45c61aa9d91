WITH marked AS (
    SELECT destination_ip, started_at, source_ip,
        started_at > lag(started_at) OVER w + INTERVAL 300 SECOND AS opens
    FROM classified_captures
    WHERE is_alert AND destination_ip IS NOT NULL AND started_at IS NOT NULL
    WINDOW w AS (PARTITION BY destination_ip ORDER BY started_at)
), numbered AS (
    SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY destination_ip ORDER BY started_at) AS episode
    FROM marked
)
SELECT destination_ip, min(started_at) AS episode_start, max(started_at) AS episode_end,
    count(*) AS n_flagged, count(DISTINCT source_ip) AS n_sources,
    first(source_ip ORDER BY n DESC, source_ip) FILTER (source_ip IS NOT NULL) AS primary_suspect
FROM (SELECT *, count(*) OVER (PARTITION BY destination_ip, episode, source_ip) AS n FROM numbered)
GROUP BY destination_ip, episode
