-- The machines target after two loads: each machine once.
SELECT * FROM machines
