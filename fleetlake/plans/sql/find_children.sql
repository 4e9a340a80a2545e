-- Segments, sensors and versions under the drives of car HVK208.
WITH p AS (SELECT DISTINCT drive_id FROM drives WHERE car_id = 'HVK208'),
s AS (SELECT drive_id, segment_id FROM segments WHERE drive_id IN (SELECT drive_id FROM p)),
n AS (SELECT s.drive_id, x.sensor_id FROM sensors x JOIN s USING (segment_id)),
v AS (SELECT n.drive_id, x.sensorversion_id FROM sensor_versions x JOIN n USING (sensor_id))
SELECT drive_id, 'segment' AS level, segment_id AS child_id FROM s
UNION ALL SELECT drive_id, 'sensor', sensor_id FROM n
UNION ALL SELECT drive_id, 'version', sensorversion_id FROM v
