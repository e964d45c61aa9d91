SELECT date_trunc('minute', timestamp) AS minute_start, count(*) AS n_requests,
    count(*) FILTER (status >= 400) AS n_errors
FROM requests WHERE abs(epoch_us(received_at) - epoch_us(timestamp)) <= 600000000
GROUP BY ALL
