-- Cartridge drive folders: bad names, drives already catalogued, and new drives placed on the ring.
WITH d AS (SELECT * FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1), e AS (SELECT parent, name, bool_or(is_dir) AS is_dir, max(size) AS size, max(digest) AS digest FROM file_entries GROUP BY parent, name),
c AS (SELECT cluster_id, round(160 * weight::DOUBLE)::INT AS n FROM storage_clusters WHERE available AND weight > 0),
pt AS (SELECT h, min(cluster_id) AS cluster_id FROM (SELECT cluster_id, ('0x' || substr(md5(cluster_id || '-' || i::VARCHAR), 1, 15))::BIGINT AS h
  FROM c, range(c.n) t(i)) GROUP BY h),
f AS (SELECT DISTINCT root, name AS dir_name FROM file_entries WHERE is_dir AND parent = root AND starts_with(root, '/ingest/')
  AND name NOT IN ('lost+found', 'System Volume Information')),
p AS (SELECT f.*, regexp_matches(dir_name, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})') AND try_strptime(regexp_extract(dir_name, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})', 3), '%Y%m%dT%H%M%S') IS NOT NULL AS ok,
  regexp_extract(dir_name, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})', 1) AS project_name, regexp_extract(dir_name, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})', 2) AS car_id,
  try_strptime(regexp_extract(dir_name, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})', 3), '%Y%m%dT%H%M%S') AS logged_at FROM f),
st AS (SELECT p.root, p.dir_name, coalesce(sum(e.size) FILTER (WHERE NOT e.is_dir), 0)::BIGINT AS size, count(e.name)::INT AS file_count
  FROM p LEFT JOIN e ON e.parent = p.root || '/' || p.dir_name GROUP BY p.root, p.dir_name),
g AS (SELECT p.*, st.size AS s_size, st.file_count AS s_count, d.drive_id IS NOT NULL AS known, d.cluster_id AS k_cluster,
  d.size AS k_size, d.file_count AS k_count, d.target_path AS k_target,
  coalesce((SELECT arg_min(cluster_id, h) FROM pt WHERE pt.h >= ('0x' || substr(md5(p.dir_name), 1, 15))::BIGINT),
    (SELECT arg_min(cluster_id, h) FROM pt)) AS placed
  FROM p JOIN st USING (root, dir_name) LEFT JOIN d ON d.drive_id = p.dir_name)
SELECT root, dir_name, CASE WHEN ok THEN dir_name END AS drive_id,
  CASE WHEN NOT ok THEN 'bad_name' WHEN known THEN 'known' ELSE 'registered' END AS outcome,
  CASE WHEN ok THEN car_id END AS car_id, CASE WHEN ok THEN project_name END AS project_name,
  CASE WHEN ok THEN logged_at END AS logged_at,
  CASE WHEN NOT ok THEN NULL WHEN known THEN k_cluster ELSE placed END AS cluster_id,
  CASE WHEN NOT ok THEN NULL WHEN known THEN k_target ELSE (SELECT path_prefix FROM storage_clusters WHERE cluster_id = placed)
    || '/' || placed || '/raw/' || car_id || '/' || strftime(logged_at, '%Y%m') || '/' || strftime(logged_at, '%dT%H%M%S') END AS target_path,
  CASE WHEN NOT ok THEN NULL WHEN known THEN k_size ELSE s_size END AS size,
  CASE WHEN NOT ok THEN NULL WHEN known THEN k_count ELSE s_count END AS file_count
FROM g
