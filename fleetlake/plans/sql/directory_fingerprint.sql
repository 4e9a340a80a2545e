-- Bytes, entries and the MD5 of the sorted name list of each current drive's source folder.
WITH d AS (SELECT drive_id, source_path FROM (SELECT * FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1)), e AS (SELECT parent, name, bool_or(is_dir) AS is_dir, max(size) AS size, max(digest) AS digest FROM file_entries GROUP BY parent, name)
SELECT d.drive_id,
  CASE WHEN count(e.name) = 0 THEN -1 ELSE coalesce(sum(e.size) FILTER (WHERE NOT e.is_dir), 0) END::BIGINT AS size,
  CASE WHEN count(e.name) = 0 THEN -1 ELSE count(e.name) END::BIGINT AS count,
  CASE WHEN count(e.name) > 0 THEN md5('[' || string_agg('''' || e.name || '''', ', ' ORDER BY e.name) || ']') END AS names_md5
FROM d LEFT JOIN e ON e.parent = d.source_path GROUP BY d.drive_id
