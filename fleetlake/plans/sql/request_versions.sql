-- Version 0300 requested for every shipped sensor that lacks it, with its return directory.
SELECT s.sensor_id || '_0300' AS sensorversion_id, s.sensor_id, '0300' AS version, 'requested' AS state, s.segment_id,
  s.resim_path, array_to_string(list_slice(string_split(s.resim_path, '/'), -6, -1), '/') AS return_dir, s.tags
FROM sensors s WHERE s.state = 'shipped'
  AND s.sensor_id || '_0300' NOT IN (SELECT sensorversion_id FROM sensor_versions)
