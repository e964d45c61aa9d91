WITH fields AS (
    SELECT source_table, file_name, column_name,
        regexp_replace(coalesce(raw, ''), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS field,
        CASE WHEN regexp_full_match(field, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)')
             THEN TRY_CAST(field AS DOUBLE) END AS number
    FROM raw_flows UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        flow_duration, flow_iat_mean, fwd_packets, bwd_packets, fwd_pkt_len_mean, bwd_pkt_len_mean))
)
SELECT source_table, file_name, column_name,
    count(*) FILTER (field = '') AS n_blank,
    count(*) FILTER (lower(field) = 'nan') AS n_nan,
    count(*) FILTER (isinf(number)) AS n_infinite,
    count(*) FILTER (isfinite(number)) AS n_finite,
    count(*) FILTER (number IS NULL AND lower(field) NOT IN ('', 'nan')) AS n_junk,
    min(number) FILTER (isfinite(number)) AS min_value,
    max(number) FILTER (isfinite(number)) AS max_value
FROM fields GROUP BY ALL
