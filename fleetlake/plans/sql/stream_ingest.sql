-- Drives newly registered from cartridge folders, each verified against its new raw target.
WITH d AS (SELECT * FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1), e AS (SELECT parent, name, bool_or(is_dir) AS is_dir, max(size) AS size, max(digest) AS digest FROM file_entries GROUP BY parent, name),
c AS (SELECT cluster_id, round(160 * weight::DOUBLE)::INT AS n FROM storage_clusters WHERE available AND weight > 0),
pt AS (SELECT h, min(cluster_id) AS cluster_id FROM (SELECT cluster_id, ('0x' || substr(md5(cluster_id || '-' || i::VARCHAR), 1, 15))::BIGINT AS h
  FROM c, range(c.n) t(i)) GROUP BY h),
f AS (SELECT DISTINCT root, name AS drive_id FROM file_entries WHERE is_dir AND parent = root AND starts_with(root, '/ingest/')
  AND name NOT IN ('lost+found', 'System Volume Information') AND regexp_matches(name, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})')
  AND try_strptime(regexp_extract(name, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})', 3), '%Y%m%dT%H%M%S') IS NOT NULL),
n AS (SELECT drive_id, min(root) AS root FROM f WHERE drive_id NOT IN (SELECT drive_id FROM d) GROUP BY drive_id),
p AS (SELECT n.*, regexp_extract(drive_id, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})', 1) AS project_name, regexp_extract(drive_id, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})', 2) AS car_id,
  try_strptime(regexp_extract(drive_id, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})', 3), '%Y%m%dT%H%M%S') AS logged_at,
  coalesce((SELECT arg_min(cluster_id, h) FROM pt WHERE pt.h >= ('0x' || substr(md5(n.drive_id), 1, 15))::BIGINT),
    (SELECT arg_min(cluster_id, h) FROM pt)) AS placed FROM n),
t AS (SELECT p.*, (SELECT path_prefix FROM storage_clusters WHERE cluster_id = placed) || '/' || placed || '/raw/' || car_id || '/'
  || strftime(logged_at, '%Y%m') || '/' || strftime(logged_at, '%dT%H%M%S') AS target_path FROM p)
SELECT drive_id, car_id, project_name, logged_at,
  NOT EXISTS (SELECT 1 FROM f JOIN e s ON s.parent = f.root || '/' || f.drive_id WHERE f.drive_id = t.drive_id
    AND NOT EXISTS (SELECT 1 FROM e x WHERE x.parent = t.target_path AND x.name = s.name)) AS verified
FROM t
