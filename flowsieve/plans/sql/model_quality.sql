WITH scored AS (
    SELECT model_id, is_alert, label_name = 'DDoS' AS attack,
        rank() OVER (PARTITION BY model_id ORDER BY (2 * attack_class - 1) * margin)
            + (count(*) OVER (PARTITION BY model_id, margin) - 1) / 2 AS mid_rank
    FROM training_rows JOIN verdicts USING (x)
)
SELECT model_id, count(attack) AS n_rows,
    avg(CAST(is_alert = attack AS INT)) AS accuracy,
    avg(CAST(attack AS INT)) FILTER (is_alert) AS attack_precision,
    avg(CAST(is_alert AS INT)) FILTER (attack) AS attack_recall,
    (avg(mid_rank) FILTER (attack) - (count(*) FILTER (attack) + 1) / 2)
        / nullif(count(*) FILTER (NOT attack), 0) AS roc_auc
FROM saved_models LEFT JOIN scored USING (model_id)
GROUP BY model_id
