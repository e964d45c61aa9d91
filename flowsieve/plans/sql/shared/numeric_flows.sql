-- All flows, with the five features as numbers in the list x.
SELECT *, list_count(x) = 5 AS scorable, CAST(written_at AS DATE) AS feed_date,
    coalesce(flow_duration <> '' AND label_name <> '', false) AS complete
FROM (
    SELECT *, list_transform(
            [fwd_packets, bwd_packets, flow_iat_mean, fwd_pkt_len_mean, bwd_pkt_len_mean],
            lambda field: TRY_CAST(regexp_extract(field,
                '(?i)^[[:space:]]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity))[[:space:]]*$',
                1) AS DOUBLE)
        ) AS x
    FROM raw_flows
)
