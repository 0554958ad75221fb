-- Three machines with the smallest md5('42:' || machine_id), ties by machine_id.
SELECT * FROM machines ORDER BY md5('42:' || CAST(machine_id AS VARCHAR)), machine_id LIMIT 3
