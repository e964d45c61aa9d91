SELECT flow_id, margin, prediction, predicted_label, attack_probability
FROM classified_captures WHERE scorable
