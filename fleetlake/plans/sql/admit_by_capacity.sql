-- Shippable drives folded in logging order: admitted when max(minimum, size) fits what is left.
WITH RECURSIVE d AS (SELECT * FROM (SELECT * FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1) WHERE flc_state = 'ready'), e AS (SELECT parent, name, bool_or(is_dir) AS is_dir, max(size) AS size, max(digest) AS digest FROM file_entries GROUP BY parent, name),
s AS (SELECT d.drive_id, x.sensor_id, x.state, x.perm_path, g.segment_id, x.sensor_type FROM d
  JOIN segments g ON g.drive_id = d.drive_id JOIN sensors x ON x.sensor_id = g.segment_id || '_FLC'),
f AS (SELECT s.*, coalesce(f1.size, f2.size) AS size, (f1.name IS NOT NULL OR f2.name IS NOT NULL) AS found FROM s
  LEFT JOIN e f1 ON f1.parent = s.perm_path AND f1.name = s.sensor_id || '.dat' AND NOT f1.is_dir
  LEFT JOIN e f2 ON f2.parent = s.perm_path AND f2.name = s.segment_id || '_' || s.sensor_type || '.dat' AND NOT f2.is_dir),
plan AS (SELECT d.drive_id, any_value(d.logged_at) AS logged_at, count(f.sensor_id)::BIGINT AS sensor_count,
  (count(*) FILTER (WHERE f.found))::BIGINT AS found_count,
  coalesce(sum(f.size) FILTER (WHERE f.found), 0)::BIGINT AS total_size,
  CASE WHEN count(f.sensor_id) = 0 THEN 'no_sensors' WHEN bool_or(f.state <> 'created') THEN 'bad_state'
    WHEN count(*) FILTER (WHERE f.found) < count(f.sensor_id) THEN 'missing_file' ELSE 'ok' END AS status
  FROM d LEFT JOIN f USING (drive_id) GROUP BY d.drive_id),
o AS (SELECT drive_id, total_size, row_number() OVER (ORDER BY logged_at, drive_id) AS rn FROM plan WHERE status = 'ok'),
r AS (SELECT rn, drive_id, total_size, greatest(107374182400, total_size) <= 4398046511104 AS admitted,
    CASE WHEN greatest(107374182400, total_size) <= 4398046511104 THEN 4398046511104 - total_size ELSE 4398046511104 END AS rem
  FROM o WHERE rn = 1
  UNION ALL SELECT o.rn, o.drive_id, o.total_size, greatest(107374182400, o.total_size) <= r.rem,
    CASE WHEN greatest(107374182400, o.total_size) <= r.rem THEN r.rem - o.total_size ELSE r.rem END
  FROM r JOIN o ON o.rn = r.rn + 1)
SELECT drive_id, total_size, admitted, rem::BIGINT AS remaining_after FROM r
