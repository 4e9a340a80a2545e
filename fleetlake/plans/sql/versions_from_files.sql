-- Versions named by returned .dat files with a four-digit version of an existing sensor.
WITH f AS (SELECT DISTINCT parent, name, regexp_replace(name, '\.dat$', '') AS stem FROM file_entries
  WHERE NOT is_dir AND ends_with(name, '.dat')),
g AS (SELECT *, CASE WHEN contains(stem, '_') AND regexp_matches(regexp_extract(stem, '_([^_]*)$', 1), '^[0-9]{4}$')
  THEN regexp_extract(stem, '_([^_]*)$', 1) END AS version FROM f),
h AS (SELECT *, CASE WHEN version IS NOT NULL THEN regexp_replace(stem, '_[^_]*$', '') END AS sensor_id FROM g),
j AS (SELECT h.*, s.sensor_id IS NOT NULL AS known, s.segment_id AS seg FROM h LEFT JOIN sensors s USING (sensor_id)),
k AS (SELECT j.*, CASE WHEN version IS NULL THEN 'bad_version' WHEN NOT known THEN 'no_sensor' END AS reason FROM j)
SELECT parent, name, CASE WHEN reason IS NULL THEN stem END AS sensorversion_id, version, sensor_id, reason,
  CASE WHEN reason IS NULL THEN seg END AS segment_id FROM k
