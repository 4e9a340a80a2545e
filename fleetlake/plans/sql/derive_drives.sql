-- Drive rows from folder names under cartridge roots: parsed, placed on the ring, with target and share.
WITH c AS (SELECT cluster_id, round(160 * weight::DOUBLE)::INT AS n FROM storage_clusters WHERE available AND weight > 0),
pt AS (SELECT h, min(cluster_id) AS cluster_id FROM (SELECT cluster_id, ('0x' || substr(md5(cluster_id || '-' || i::VARCHAR), 1, 15))::BIGINT AS h
  FROM c, range(c.n) t(i)) GROUP BY h),
f AS (SELECT DISTINCT root, name FROM file_entries WHERE is_dir AND parent = root AND starts_with(root, '/ingest/')),
p AS (SELECT f.*, regexp_matches(name, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})') AND try_strptime(regexp_extract(name, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})', 3), '%Y%m%dT%H%M%S') IS NOT NULL AS ok,
  regexp_extract(name, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})', 1) AS pr, regexp_extract(name, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})', 2) AS car,
  try_strptime(regexp_extract(name, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})', 3), '%Y%m%dT%H%M%S') AS ts FROM f),
g AS (SELECT p.*, coalesce((SELECT arg_min(cluster_id, h) FROM pt WHERE pt.h >= ('0x' || substr(md5(p.name), 1, 15))::BIGINT),
  (SELECT arg_min(cluster_id, h) FROM pt)) AS placed FROM p),
x AS (SELECT g.*, s.path_prefix, s.smb_host, car || '/' || strftime(ts, '%Y%m') || '/' || strftime(ts, '%dT%H%M%S') AS rel
  FROM g LEFT JOIN storage_clusters s ON s.cluster_id = g.placed)
SELECT root, name, CASE WHEN ok THEN name END AS drive_id, CASE WHEN NOT ok THEN 'bad_name' END AS reason,
  CASE WHEN ok THEN pr END AS project_name, CASE WHEN ok THEN car END AS car_id, CASE WHEN ok THEN ts END AS logged_at,
  CASE WHEN ok THEN 'created' END AS state, CASE WHEN ok THEN 'not_ready' END AS flc_state, CASE WHEN ok THEN placed END AS cluster_id,
  CASE WHEN ok THEN path_prefix || '/' || placed || '/raw/' || rel END AS target_path,
  CASE WHEN ok THEN '\\' || smb_host || '\raw/' || rel || '/' || name END AS smb_share,
  CASE WHEN ok THEN root || '/' || name END AS source_path
FROM x
