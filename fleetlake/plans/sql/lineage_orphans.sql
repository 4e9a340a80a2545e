-- Segments, sensors and versions whose parent id is missing.
SELECT DISTINCT 'segment' AS level, segment_id AS child_id, drive_id AS parent_id FROM segments
  WHERE drive_id IS NULL OR drive_id NOT IN (SELECT drive_id FROM drives WHERE drive_id IS NOT NULL)
UNION ALL SELECT DISTINCT 'sensor', sensor_id, segment_id FROM sensors
  WHERE segment_id IS NULL OR segment_id NOT IN (SELECT segment_id FROM segments WHERE segment_id IS NOT NULL)
UNION ALL SELECT DISTINCT 'version', sensorversion_id, sensor_id FROM sensor_versions
  WHERE sensor_id IS NULL OR sensor_id NOT IN (SELECT sensor_id FROM sensors WHERE sensor_id IS NOT NULL)
