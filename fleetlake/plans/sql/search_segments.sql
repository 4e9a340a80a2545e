-- Z4 segments in rain at 30 to 100 km/h started in the second half of 2023 with a completed version.
SELECT segment_id, drive_id, perm_path, started_at FROM segments
WHERE project_name = 'Z4' AND Weather = 'rain' AND VelocityMax >= 30 AND VelocityMax < 100
  AND started_at >= TIMESTAMPTZ '2023-06-01 00:00:00+00' AND started_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND segment_id IN (SELECT segment_id FROM sensor_versions WHERE state = 'completed')
