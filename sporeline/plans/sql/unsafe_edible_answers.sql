WITH {{labelled_predictions}},
v AS (SELECT DISTINCT ON (id, updated_at) id AS record_id, updated_at, lower(trim(class_label)) IN ('p', 'poison', 'poisonous') AS known
      FROM labelled_records),
a AS (SELECT lp.*, v.known FROM lp ASOF LEFT JOIN v ON v.record_id = lp.record_id AND lp.created_at >= v.updated_at WHERE label = 1),
w AS (SELECT record_id, count(*) AS wrong_answers, min(created_at) AS first_at, max(created_at) AS last_at,
             count(*) FILTER (known) AS after_known
      FROM a WHERE prediction = 0 GROUP BY record_id)
SELECT w.*, EXISTS (SELECT 1 FROM a WHERE a.record_id = w.record_id AND a.prediction = 1 AND a.created_at > w.last_at) AS put_right
FROM w
