SELECT *, list_position(label_names, 'DDoS') - 1 AS attack_class,
    row_number() OVER (ORDER BY saved_at DESC, model_id DESC) = 1 AS is_current
FROM saved_models
