-- The log lines that are requests, with their typed fields.
SELECT line_id, site, file_name, line_no, received_at, g.ip AS ip,
    local_time - to_minutes(CASE t.sign WHEN '-' THEN -zone ELSE zone END) AS timestamp,
    g.method AS method, g.url AS url, TRY_CAST(g.status AS INT) AS status,
    coalesce(CASE WHEN regexp_full_match(g.size, '\d+') THEN TRY_CAST(g.size AS BIGINT) END, 0)
        AS size,
    g.user_agent AS user_agent
FROM (
    SELECT *,
        try_strptime(concat_ws(' ', t.day, t.month, t.year, t.hour, t.minute, t.second),
                     '%d %b %Y %H %M %S') AS local_time,
        coalesce(TRY_CAST(t.zone_hours AS INT) * 60 + TRY_CAST(t.zone_minutes AS INT), 0) AS zone
    FROM matched_lines
)
WHERE local_time IS NOT NULL AND t.year <> '0000' AND t.zone_minutes < '60' AND zone <= 18 * 60
