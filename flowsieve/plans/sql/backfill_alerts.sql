SELECT record_id, feed_date, model_id, prediction, attack_probability
FROM numeric_flows JOIN verdicts USING (x)
WHERE source_table = 'flow_feed' AND complete AND saved_at <= written_at
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY saved_at DESC, model_id DESC) = 1
    AND is_alert
