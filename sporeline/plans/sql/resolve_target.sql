SELECT id, class AS class_encoded FROM field_specimens
