WITH e AS (SELECT CASE WHEN lower(class) IN ('p', 'poison', 'poisonous') THEN 1 ELSE 0 END AS class_encoded FROM field_specimens)
SELECT class_encoded, count(*)::BIGINT AS count, count(*)::DOUBLE / sum(count(*)) OVER () AS share FROM e GROUP BY ALL
