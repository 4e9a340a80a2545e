-- Files directly at each copied drive's target, numbered from 1 by name.
WITH d AS (SELECT * FROM (SELECT * FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1) WHERE state = 'copied'),
e AS (SELECT parent, name, bool_or(is_dir) AS is_dir FROM file_entries GROUP BY parent, name)
SELECT d.drive_id, e.name AS file_name, (row_number() OVER (PARTITION BY d.drive_id ORDER BY e.name))::INT AS sequence
FROM d JOIN e ON e.parent = d.target_path AND NOT e.is_dir
