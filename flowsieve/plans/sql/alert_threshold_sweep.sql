SELECT CAST(t AS INT) AS threshold_percent,
    count(*) FILTER (attack_probability > t / 100 AND label_name = 'DDoS') AS true_alerts,
    count(*) FILTER (attack_probability > t / 100 AND label_name <> 'DDoS') AS false_alerts,
    count(*) FILTER (attack_probability <= t / 100 AND label_name = 'DDoS') AS missed_attacks,
    count(*) FILTER (attack_probability <= t / 100 AND label_name <> 'DDoS') AS true_quiet
FROM range(1, 100) thresholds(t)
LEFT JOIN (SELECT * FROM training_rows JOIN verdicts USING (x) WHERE is_current) ON true
GROUP BY t
