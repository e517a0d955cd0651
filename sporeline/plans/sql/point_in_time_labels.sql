WITH v AS (
  SELECT DISTINCT ON (id, updated_at) id AS record_id, updated_at,
         CASE WHEN lower(trim(class_label)) IN ('p', 'poison', 'poisonous') THEN 1
              WHEN lower(trim(class_label)) IN ('e', 'edible') THEN 0 END AS label
  FROM labelled_records),
now AS (SELECT DISTINCT ON (record_id) record_id, label FROM v ORDER BY record_id, updated_at DESC)
SELECT l.id, l.record_id, l.created_at, v.label::INTEGER AS label_then, now.label::INTEGER AS label_now,
       coalesce(v.label <> now.label, false) AS corrected
FROM prediction_log l JOIN now ON now.record_id = l.record_id
ASOF LEFT JOIN v ON v.record_id = l.record_id AND l.created_at >= v.updated_at
