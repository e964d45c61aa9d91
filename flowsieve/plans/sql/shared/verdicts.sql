-- What each model says about each feature list.
SELECT *, CAST(margin > 0 AS DOUBLE) AS prediction,
    label_names[CAST(margin > 0 AS INT) + 1] AS predicted_label,
    CAST(margin > 0 AS INT) = attack_class AS is_alert,
    abs(1 - attack_class - 1 / (1 + exp(-2 * margin))) AS attack_probability
FROM (
    SELECT x, model_id, round(sum(tree_weight * node_value), 9) AS margin
    FROM tree_steps WHERE feature_no IS NULL GROUP BY ALL
)
JOIN classifiers USING (model_id)
