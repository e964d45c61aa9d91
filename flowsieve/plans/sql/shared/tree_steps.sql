-- Every node that a feature list passes, with the feature and change in value that led to it.
SELECT x, n.tree_id, n.model_id, n.tree_no, n.tree_weight, n.node_no, n.feature_no, n.threshold,
    n.node_value, CAST(NULL AS INT) AS tested, n.node_value AS change
FROM (SELECT DISTINCT x, 1 AS node_no FROM numeric_flows WHERE scorable)
JOIN tree_nodes n USING (node_no)
UNION ALL
SELECT s.x, n.tree_id, n.model_id, n.tree_no, n.tree_weight, n.node_no, n.feature_no, n.threshold,
    n.node_value, s.feature_no, n.node_value - s.node_value
FROM tree_steps s
JOIN tree_nodes n ON n.tree_id = s.tree_id
    AND n.node_no = 2 * s.node_no + CAST(s.x[s.feature_no + 1] > s.threshold AS INT)
