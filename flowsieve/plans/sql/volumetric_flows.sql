WITH measured AS (
    SELECT flow_id, source_ip, x[1] AS fwd_packets, x[3] AS flow_iat_mean
    FROM numeric_flows WHERE source_table = 'flow_captures' AND isfinite(x[1]) AND isfinite(x[3])
), limited AS (
    SELECT *,
        (SELECT list(fwd_packets ORDER BY fwd_packets)[(95 * count(*) + 99) // 100] FROM measured)
            AS packet_limit,
        (SELECT list(flow_iat_mean ORDER BY flow_iat_mean)[(count(*) + 3) // 4] FROM measured)
            AS gap_limit
    FROM measured
)
SELECT * FROM limited WHERE fwd_packets >= packet_limit AND flow_iat_mean <= gap_limit
