SELECT record_id, file_name,
    concat_ws(',',
        CASE WHEN coalesce(flow_duration, '') = '' THEN 'flow_duration' END,
        CASE WHEN x[3] IS NULL THEN 'flow_iat_mean' END,
        CASE WHEN x[1] IS NULL THEN 'fwd_packets' END,
        CASE WHEN x[2] IS NULL THEN 'bwd_packets' END,
        CASE WHEN x[4] IS NULL THEN 'fwd_pkt_len_mean' END,
        CASE WHEN x[5] IS NULL THEN 'bwd_pkt_len_mean' END,
        CASE WHEN coalesce(label_name, '') = '' THEN 'label_name' END
    ) AS bad_columns,
    scorable
FROM numeric_flows WHERE source_table = 'flow_feed' AND NOT (scorable AND complete)
