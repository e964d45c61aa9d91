SELECT ip, count(*) AS n_requests, count(*) FILTER (status >= 400) AS n_errors,
    n_errors / n_requests AS error_rate,
    count(DISTINCT url) AS n_urls, count(DISTINCT user_agent) AS n_agents,
    first(url ORDER BY n DESC, url) AS top_url, max(n) AS top_url_requests,
    CAST(sum(size) AS DECIMAL(38, 0)) AS total_size,
    min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM (SELECT *, count(*) OVER (PARTITION BY ip, url) AS n FROM requests)
GROUP BY ip
