SELECT record_id, prediction, attack_probability, is_alert FROM classified_feed WHERE scorable
