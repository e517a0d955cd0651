WITH c AS (SELECT id, updated_at, CASE WHEN lower(trim(class_label)) IN ('p', 'poison', 'poisonous') THEN 1
                                      WHEN lower(trim(class_label)) IN ('e', 'edible') THEN 0 END AS label FROM labelled_records),
p AS (SELECT id, count(DISTINCT updated_at) AS versions, count(DISTINCT label) AS labels FROM c GROUP BY id)
SELECT count(*)::BIGINT AS records, count(*) FILTER (WHERE versions > 1)::BIGINT AS revised_records,
       count(*) FILTER (WHERE labels > 1)::BIGINT AS corrected_records,
       (count(*) FILTER (WHERE labels > 1))::DOUBLE / count(*) AS corrected_share
FROM p
