-- Rainy Z4 segments at 30 km/h or more, with their ids, drive, permanent path and start.
SELECT segment_id, drive_id, perm_path, started_at FROM segments WHERE project_name = 'Z4' AND Weather = 'rain' AND VelocityMax >= 30
