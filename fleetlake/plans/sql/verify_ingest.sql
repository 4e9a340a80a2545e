-- Each cartridge drive folder: catalogued, source names missing at the target, and sizes.
WITH d AS (SELECT * FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1), e AS (SELECT parent, name, bool_or(is_dir) AS is_dir, max(size) AS size, max(digest) AS digest FROM file_entries GROUP BY parent, name),
f AS (SELECT DISTINCT root, name AS drive_id, root || '/' || name AS src FROM file_entries
  WHERE is_dir AND parent = root AND starts_with(root, '/ingest/') AND name NOT IN ('lost+found', 'System Volume Information')
  AND regexp_matches(name, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})') AND try_strptime(regexp_extract(name, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})', 3), '%Y%m%dT%H%M%S') IS NOT NULL),
g AS (SELECT f.*, d.target_path, d.drive_id IS NOT NULL AS catalogued FROM f LEFT JOIN d USING (drive_id)),
m AS (SELECT g.root, g.drive_id, count(*) FILTER (WHERE t.name IS NULL) AS missing FROM g JOIN e s ON s.parent = g.src
  LEFT JOIN e t ON t.parent = g.target_path AND t.name = s.name GROUP BY g.root, g.drive_id)
SELECT g.root, g.drive_id, g.catalogued, coalesce(m.missing, 0)::BIGINT AS missing_count,
  g.catalogued AND coalesce(m.missing, 0) = 0 AS verified,
  (SELECT coalesce(sum(size) FILTER (WHERE NOT is_dir), 0) FROM e WHERE parent = g.src)::BIGINT AS source_size,
  (SELECT count(*) FROM e WHERE parent = g.src)::BIGINT AS source_count,
  (SELECT coalesce(sum(size) FILTER (WHERE NOT is_dir), 0) FROM e WHERE parent = g.target_path)::BIGINT AS target_size,
  (SELECT count(*) FROM e WHERE parent = g.target_path)::BIGINT AS target_count
FROM g LEFT JOIN m USING (root, drive_id)
