-- Per car: drive folders directly under cartridge roots, each drive once with its largest copy.
WITH e AS (SELECT parent, name, bool_or(is_dir) AS is_dir, max(size) AS size, max(digest) AS digest FROM file_entries GROUP BY parent, name),
f AS (SELECT DISTINCT root, name AS drive_id, root || '/' || name AS path FROM file_entries
  WHERE is_dir AND parent = root AND starts_with(root, '/ingest/') AND regexp_matches(name, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})')),
p AS (SELECT *, regexp_extract(drive_id, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})', 2) AS car_id,
  try_strptime(regexp_extract(drive_id, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})', 3), '%Y%m%dT%H%M%S') AS ts FROM f),
s AS (SELECT p.drive_id, p.car_id, p.ts, coalesce(sum(e.size) FILTER (WHERE NOT e.is_dir), 0) AS size,
  count(e.name) AS files FROM p LEFT JOIN e ON e.parent = p.path WHERE p.ts IS NOT NULL GROUP BY p.root, p.drive_id, p.car_id, p.ts),
d AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY size DESC, files DESC) = 1)
SELECT car_id, count(*)::BIGINT AS drives, sum(files)::BIGINT AS files, sum(size)::BIGINT AS total_size, min(ts) AS first_logged
FROM d GROUP BY car_id
