-- Every machine, by id.
SELECT id, name, equipment_type, location, status FROM equipment ORDER BY id
