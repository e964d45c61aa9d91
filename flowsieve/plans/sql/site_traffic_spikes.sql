WITH counts AS (
    SELECT site, date_trunc('minute', timestamp) AS minute_start, count(*) AS n_requests
    FROM requests GROUP BY ALL
)
SELECT now.site, now.minute_start, now.n_requests,
    avg(coalesce(past.n_requests, 0)) AS baseline_mean,
    round((now.n_requests - baseline_mean)
          / nullif(stddev_pop(coalesce(past.n_requests, 0)), 0), 9) AS spike_score
FROM (SELECT *, unnest(range(1, 61)) AS back FROM counts) now
LEFT JOIN counts past ON past.site IS NOT DISTINCT FROM now.site
    AND past.minute_start = now.minute_start - to_minutes(back)
GROUP BY now.site, now.minute_start, now.n_requests
