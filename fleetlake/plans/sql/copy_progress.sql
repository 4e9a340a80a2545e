-- MiB at or below each drive's source folder, MiB already at or below its target, and the share.
WITH d AS (SELECT * FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1), e AS (SELECT parent, name, bool_or(is_dir) AS is_dir, max(size) AS size, max(digest) AS digest FROM file_entries GROUP BY parent, name),
s AS (SELECT d.drive_id, d.target_path, sum(e.size) FILTER (WHERE NOT e.is_dir) AS b FROM d JOIN e
  ON e.parent = d.source_path OR starts_with(e.parent, d.source_path || '/') GROUP BY d.drive_id, d.target_path),
t AS (SELECT d.drive_id, sum(e.size) FILTER (WHERE NOT e.is_dir) AS b FROM d JOIN e
  ON e.parent = d.target_path OR starts_with(e.parent, d.target_path || '/') GROUP BY d.drive_id)
SELECT s.drive_id, coalesce(s.b, 0) / 1048576.0 AS source_mb, coalesce(t.b, 0) / 1048576.0 AS target_mb,
  CASE WHEN coalesce(s.b, 0) > 0 THEN 100.0 * (coalesce(t.b, 0) / 1048576.0) / (s.b / 1048576.0) END AS percent
FROM s LEFT JOIN t USING (drive_id)
