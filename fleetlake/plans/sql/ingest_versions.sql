-- Returned files in leaf folders of the return area matched to sensors and versions.
WITH e AS (SELECT parent, name, bool_or(is_dir) AS is_dir, max(size) AS size, max(digest) AS digest FROM file_entries GROUP BY parent, name),
u AS (SELECT * FROM e WHERE parent = '/ifs/resim-drop' OR starts_with(parent, '/ifs/resim-drop/')),
lf AS (SELECT f.parent, f.name FROM u f WHERE NOT f.is_dir
  AND NOT EXISTS (SELECT 1 FROM u x WHERE x.is_dir AND x.parent = f.parent)
  AND NOT EXISTS (SELECT 1 FROM u x WHERE starts_with(x.parent, f.parent || '/'))),
st AS (SELECT *, CASE WHEN contains(name, '.') THEN regexp_replace(name, '\.[^.]*$', '') ELSE name END AS stem FROM lf),
j AS (SELECT st.*, CASE WHEN regexp_matches(stem, '^(.*)_([0-9]{4})$') THEN regexp_extract(stem, '^(.*)_([0-9]{4})$', 1) END AS sid
  FROM st),
k AS (SELECT j.*, s.resim_path, s.sensor_id IS NOT NULL AS known,
  EXISTS (SELECT 1 FROM sensor_versions v WHERE v.sensorversion_id = j.stem) AS have FROM j LEFT JOIN sensors s ON s.sensor_id = j.sid),
o AS (SELECT k.*, CASE WHEN sid IS NULL THEN 'bad_name' WHEN NOT known THEN 'no_sensor' ELSE 'completed' END AS outcome FROM k)
SELECT parent, name, CASE WHEN outcome = 'completed' THEN stem END AS sensorversion_id, outcome,
  CASE WHEN outcome = 'completed' THEN resim_path || '/' || name END AS destination,
  CASE WHEN outcome = 'completed' THEN NOT have END AS created FROM o
