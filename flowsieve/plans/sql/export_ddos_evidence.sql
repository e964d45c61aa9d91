SELECT * FROM flow_captures
WHERE flow_id IN (SELECT flow_id FROM classified_captures WHERE is_alert)
