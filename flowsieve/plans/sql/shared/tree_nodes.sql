SELECT tree_id, model_id, tree_no, tree_weight, unnest(nodes, recursive := true) FROM model_trees
