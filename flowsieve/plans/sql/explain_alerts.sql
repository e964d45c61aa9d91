WITH effects AS (
    SELECT x,
        round(sum(credit) FILTER (tested IS NULL), 9) AS base_value,
        round(coalesce(sum(credit) FILTER (tested = 0), 0), 9) AS fwd_packets_effect,
        round(coalesce(sum(credit) FILTER (tested = 1), 0), 9) AS bwd_packets_effect,
        round(coalesce(sum(credit) FILTER (tested = 2), 0), 9) AS flow_iat_mean_effect,
        round(coalesce(sum(credit) FILTER (tested = 3), 0), 9) AS fwd_pkt_len_mean_effect,
        round(coalesce(sum(credit) FILTER (tested = 4), 0), 9) AS bwd_pkt_len_mean_effect
    FROM (
        SELECT x, tested, (2 * attack_class - 1) * tree_weight * change AS credit
        FROM tree_steps JOIN classifiers USING (model_id) WHERE is_current
    )
    GROUP BY x
)
SELECT flow_id, effects.* EXCLUDE (x) FROM classified_captures JOIN effects USING (x) WHERE is_alert
