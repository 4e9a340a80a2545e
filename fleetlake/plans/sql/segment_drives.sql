-- One candidate segment per file at each copied drive's target, numbered by name.
WITH d AS (SELECT * FROM (SELECT * FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1) WHERE state = 'copied'), e AS (SELECT parent, name, bool_or(is_dir) AS is_dir, max(size) AS size, max(digest) AS digest FROM file_entries GROUP BY parent, name),
f AS (SELECT d.drive_id, d.car_id, d.project_name, d.logged_at, d.cluster_id, e.name,
  row_number() OVER (PARTITION BY d.drive_id ORDER BY e.name) AS sequence,
  CASE WHEN contains(e.name, '.') THEN regexp_replace(e.name, '\.[^.]*$', '') ELSE e.name END AS segment_id
  FROM d JOIN e ON e.parent = d.target_path AND NOT e.is_dir),
r AS (SELECT f.*, regexp_matches(segment_id, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})-([0-9]{8}T[0-9]{6})$') AS ok, regexp_extract(segment_id, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})-([0-9]{8}T[0-9]{6})$', 1) AS p,
  regexp_extract(segment_id, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})-([0-9]{8}T[0-9]{6})$', 2) AS c, try_strptime(regexp_extract(segment_id, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})-([0-9]{8}T[0-9]{6})$', 3), '%Y%m%dT%H%M%S') AS s,
  try_strptime(regexp_extract(segment_id, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})-([0-9]{8}T[0-9]{6})$', 4), '%Y%m%dT%H%M%S') AS t FROM f),
x AS (SELECT r.*, CASE WHEN NOT ok OR s IS NULL OR t IS NULL THEN 'bad_id' WHEN c <> car_id THEN 'car_mismatch'
  WHEN p <> project_name THEN 'project_mismatch' END AS reason FROM r)
SELECT drive_id, name AS file_name, sequence::INT AS sequence, segment_id, reason,
  CASE WHEN reason IS NULL THEN s END AS started_at, CASE WHEN reason IS NULL THEN t END AS ended_at,
  CASE WHEN reason IS NULL THEN c2.path_prefix || '/' || x.cluster_id || '/perm/' || x.car_id || '/' || strftime(x.logged_at, '%Y%m')
    || '/' || strftime(x.logged_at, '%dT%H%M%S') || '/' || lpad(sequence::VARCHAR, 4, '0') END AS perm_path
FROM x LEFT JOIN storage_clusters c2 ON c2.cluster_id = x.cluster_id
