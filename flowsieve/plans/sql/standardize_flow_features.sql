WITH cells AS (
    SELECT flow_id, k, coalesce(x[k], 0) AS value,
        CASE WHEN bool_and(isfinite(value)) OVER (PARTITION BY flow_id) THEN value END AS used
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS k FROM numeric_flows)
    WHERE source_table = 'flow_captures'
), scaled AS (
    SELECT *, (used - avg(used) OVER w) / coalesce(nullif(stddev_pop(used) OVER w, 0), 1) AS score
    FROM cells WINDOW w AS (PARTITION BY k)
)
SELECT flow_id, v[1] AS fwd_packets, v[2] AS bwd_packets, v[3] AS flow_iat_mean,
    v[4] AS fwd_pkt_len_mean, z[1] AS fwd_packets_z, z[2] AS bwd_packets_z,
    z[3] AS flow_iat_mean_z, z[4] AS fwd_pkt_len_mean_z
FROM (
    SELECT flow_id, list(value ORDER BY k) AS v, list(score ORDER BY k) AS z
    FROM scaled GROUP BY flow_id
)
