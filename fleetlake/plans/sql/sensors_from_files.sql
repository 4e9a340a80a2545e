-- Sensors named by permanent .dat files, rejected when their segment is unknown or their type is not a sensor type.
WITH f AS (SELECT DISTINCT parent, name, regexp_replace(name, '\.[^.]*$', '') AS stem FROM file_entries
  WHERE NOT is_dir AND ends_with(name, '.dat')),
g AS (SELECT *, regexp_extract(stem, '^(.*)_([A-Z]{2,4})$', 1) AS segment_id, regexp_extract(stem, '^(.*)_([A-Z]{2,4})$', 2) AS sensor_type
  FROM f WHERE regexp_matches(stem, '^(.*)_([A-Z]{2,4})$')),
j AS (SELECT g.*, s.segment_id IS NOT NULL AS known, s.drive_id AS d FROM g LEFT JOIN segments s USING (segment_id)),
k AS (SELECT j.*, CASE WHEN NOT known THEN 'no_segment' WHEN sensor_type NOT IN ('FLC', 'FLR', 'FSRL', 'FSRR', 'SOD', 'EH')
  THEN 'bad_type' END AS reason FROM j)
SELECT parent, name, CASE WHEN reason IS NULL THEN stem END AS sensor_id, segment_id, sensor_type, reason,
  CASE WHEN reason IS NULL THEN d END AS drive_id FROM k
