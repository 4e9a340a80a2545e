-- Source tree against target tree of each current drive with both listed, by relative path.
WITH d AS (SELECT * FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1), e AS (SELECT parent, name, bool_or(is_dir) AS is_dir, max(size) AS size, max(digest) AS digest FROM file_entries GROUP BY parent, name),
p AS (SELECT drive_id, source_path, target_path FROM d
  WHERE EXISTS (SELECT 1 FROM e WHERE e.parent = d.source_path OR starts_with(e.parent, d.source_path || '/'))
    AND EXISTS (SELECT 1 FROM e WHERE e.parent = d.target_path OR starts_with(e.parent, d.target_path || '/'))),
s AS (SELECT p.drive_id, substr(e.parent || '/' || e.name, length(p.source_path) + 2) AS rel_path, e.size, e.digest FROM p
  JOIN e ON e.parent = p.source_path OR starts_with(e.parent, p.source_path || '/')),
t AS (SELECT p.drive_id, substr(e.parent || '/' || e.name, length(p.target_path) + 2) AS rel_path, e.size, e.digest FROM p
  JOIN e ON e.parent = p.target_path OR starts_with(e.parent, p.target_path || '/'))
SELECT coalesce(s.drive_id, t.drive_id) AS drive_id, coalesce(s.rel_path, t.rel_path) AS rel_path,
  CASE WHEN t.rel_path IS NULL THEN 'only_source' WHEN s.rel_path IS NULL THEN 'only_target'
    WHEN s.size IS DISTINCT FROM t.size OR (s.digest IS NOT NULL AND t.digest IS NOT NULL AND s.digest <> t.digest) THEN 'differs'
    ELSE 'same' END AS status
FROM s FULL OUTER JOIN t ON s.drive_id = t.drive_id AND s.rel_path = t.rel_path
