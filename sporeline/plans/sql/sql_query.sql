SELECT m.experiment_id, m.split, count(*) AS rows, count(DISTINCT f.id) AS specimens,
       avg(CASE WHEN isnan(f.cap_diameter) THEN NULL ELSE f.cap_diameter END) AS mean_cap_diameter
FROM split_members m JOIN field_specimens f ON m.feature_id = f.id
WHERE m.experiment_id IS NOT NULL
GROUP BY m.experiment_id, m.split
