WITH cells AS (
    SELECT flow_id, file_name, k, x[k] AS value,
        dense_rank() OVER (PARTITION BY file_name, k ORDER BY x[k] <> 0, x[k]) - 1 AS category
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS k FROM training_rows)
)
SELECT flow_id, file_name, list(value ORDER BY k) AS features,
    list(CASE WHEN is_few THEN category ELSE value END ORDER BY k) AS indexed_features,
    CAST(count(*) FILTER (is_few) AS INT) AS n_categorical
FROM (SELECT *, max(category) OVER (PARTITION BY file_name, k) < 4 AS is_few FROM cells)
GROUP BY flow_id, file_name
