SELECT label_name, count(*) AS n_rows,
    CAST(row_number() OVER (ORDER BY count(*) DESC, label_name) - 1 AS DOUBLE) AS label_index,
    label_name = 'DDoS' AS is_attack
FROM training_rows GROUP BY label_name
