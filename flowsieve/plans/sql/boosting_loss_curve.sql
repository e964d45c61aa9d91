WITH partial_margins AS (
    SELECT x, model_id, tree_no,
        round(sum(tree_weight * node_value) OVER (PARTITION BY x, model_id ORDER BY tree_no), 9) AS f
    FROM tree_steps WHERE feature_no IS NULL
), labelled AS (
    SELECT model_id, tree_no, f, 2 * list_position(label_names, label_name) - 3 AS y
    FROM training_rows JOIN partial_margins USING (x) JOIN saved_models USING (model_id)
    WHERE list_contains(label_names, label_name)
)
SELECT model_id, tree_no, count(y) AS n_rows, avg(2 * ln(1 + exp(-2 * y * f))) AS mean_loss,
    count(*) FILTER ((f > 0) <> (y > 0)) AS n_wrong
FROM model_trees JOIN saved_models USING (model_id) LEFT JOIN labelled USING (model_id, tree_no)
GROUP BY model_id, tree_no
