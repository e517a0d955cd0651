SELECT id, class, CASE WHEN lower(class) IN ('p', 'poison', 'poisonous') THEN 1 ELSE 0 END AS class_encoded
FROM field_specimens
