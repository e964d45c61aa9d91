SELECT flow_id, x[1] AS fwd_packets, x[2] AS bwd_packets, x[3] AS flow_iat_mean,
    x[4] AS fwd_pkt_len_mean, x[5] AS bwd_pkt_len_mean, label_name
FROM training_rows
