WITH cells AS (
    SELECT source_table, feed_date, label_name, unnest(x) AS value,
        unnest(['fwd_packets', 'bwd_packets', 'flow_iat_mean', 'fwd_pkt_len_mean',
                'bwd_pkt_len_mean']) AS feature
    FROM numeric_flows
    WHERE scorable
        AND (source_table = 'flow_feed' OR source_table = 'labelled_flows' AND label_name <> '')
), deciles AS (
    SELECT feature,
        list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10]) AS cuts
    FROM (
        SELECT feature, list(value ORDER BY value) AS sorted
        FROM cells WHERE feed_date IS NULL GROUP BY feature
    )
), shares AS (
    SELECT feed_date, feature, bin_no, count(*) AS n_rows,
        (count(*) FILTER (own_bin = bin_no) + 0.5) / (count(*) + 5) AS part
    FROM (
        SELECT feed_date, feature, unnest(range(10)) AS bin_no,
            len(list_filter(cuts, lambda cut: cut < value)) AS own_bin
        FROM cells JOIN deciles USING (feature)
    )
    GROUP BY ALL
)
SELECT p.feed_date, feature, p.n_rows,
    sum((p.part - q.part) * ln(p.part / q.part)) AS stability_index
FROM shares p JOIN shares q USING (feature, bin_no)
WHERE p.feed_date IS NOT NULL AND q.feed_date IS NULL
GROUP BY ALL
