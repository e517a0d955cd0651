SELECT m.experiment_id, m.split, m.id AS member_id, f.id, f.cap_diameter, f.cap_shape, f.class
FROM split_members m JOIN field_specimens f ON m.feature_id = f.id
