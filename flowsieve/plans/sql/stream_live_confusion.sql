SELECT feed_date, label_name, predicted_label, count(DISTINCT record_id) AS n_records
FROM classified_feed WHERE scorable AND label_name <> ''
GROUP BY ALL
