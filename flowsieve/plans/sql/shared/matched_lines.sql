-- Every log line with the groups of the log pattern, and the parts of its time.
SELECT *, regexp_extract(
        g.time, '^(\d\d?)/([A-Za-z]{3})/(\d{4}):(\d\d?):(\d\d?):(\d\d?) (?:Z|([+-])(\d\d):?(\d\d))$',
        ['day', 'month', 'year', 'hour', 'minute', 'second', 'sign', 'zone_hours', 'zone_minutes']
    ) AS t
FROM (
    SELECT *, regexp_extract(
            line_text,
            replace('^(\S+) \S+ \S+ \[(.+?)\] "(\S+) (\S+) \S+" (\d{3}) (\S+) ".*?" "(.*?)"',
                    '\S', '[^[:space:]]'),
            ['ip', 'time', 'method', 'url', 'status', 'size', 'user_agent']
        ) AS g
    FROM access_log
)
