-- Sensors of types FLC, SOD and XX1 for every segment: bad type, conflict or created.
WITH r AS (SELECT s.*, t.sensor_type, s.segment_id || '_' || t.sensor_type AS sid FROM segments s,
  (VALUES ('FLC'), ('SOD'), ('XX1')) t(sensor_type)),
o AS (SELECT r.*, CASE WHEN sensor_type NOT IN ('FLC','FLR','FSRL','FSRR','SOD','EH') THEN 'bad_type'
  WHEN sid IN (SELECT sensor_id FROM sensors) THEN 'conflict' END AS reason FROM r)
SELECT sid AS sensor_id, segment_id, sensor_type, reason, CASE WHEN reason IS NULL THEN 'created' END AS state,
  CASE WHEN reason IS NULL THEN drive_id END AS drive_id, CASE WHEN reason IS NULL THEN tags END AS tags,
  CASE WHEN reason IS NULL THEN perm_path END AS perm_path FROM o
