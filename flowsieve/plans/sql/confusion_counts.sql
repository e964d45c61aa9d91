SELECT model_id, label_name, prediction, predicted_label, count(*) AS count
FROM training_rows JOIN verdicts USING (x)
GROUP BY ALL
