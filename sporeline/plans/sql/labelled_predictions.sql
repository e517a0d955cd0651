WITH {{labelled_predictions}}
SELECT id, record_id, model_type, created_at, label, prediction, score FROM lp
