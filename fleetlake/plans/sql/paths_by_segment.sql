-- Permanent sensor paths of sensors tagged raining, first 100 by segment and path, per segment.
WITH r AS (SELECT segment_id, perm_path || '/' || sensor_id || '.dat' AS path FROM sensors
  WHERE list_contains(tags, 'raining') ORDER BY segment_id, path LIMIT 100)
SELECT segment_id, list_sort(list(path)) AS paths FROM r GROUP BY segment_id
