-- Segments from the .vpcap files at each placed drive's target, numbered by name, with nine paths.
WITH d AS (SELECT * FROM (SELECT * FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1) WHERE cluster_id IS NOT NULL), e AS (SELECT parent, name, bool_or(is_dir) AS is_dir, max(size) AS size FROM file_entries GROUP BY parent, name),
f AS (SELECT d.drive_id, d.car_id, d.project_name, d.logged_at, d.cluster_id, e.name,
  row_number() OVER (PARTITION BY d.drive_id ORDER BY e.name) AS sequence,
  regexp_replace(e.name, '\.[^.]*$', '') AS segment_id
  FROM d JOIN e ON e.parent = d.target_path AND NOT e.is_dir AND ends_with(e.name, '.vpcap')),
r AS (SELECT f.*, regexp_matches(segment_id, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})-([0-9]{8}T[0-9]{6})$') AND try_strptime(regexp_extract(segment_id, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})-([0-9]{8}T[0-9]{6})$', 3), '%Y%m%dT%H%M%S') IS NOT NULL
    AND try_strptime(regexp_extract(segment_id, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})-([0-9]{8}T[0-9]{6})$', 4), '%Y%m%dT%H%M%S') IS NOT NULL AS ok,
  regexp_extract(segment_id, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})-([0-9]{8}T[0-9]{6})$', 1) AS p, regexp_extract(segment_id, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})-([0-9]{8}T[0-9]{6})$', 2) AS c FROM f),
x AS (SELECT r.*, CASE WHEN NOT ok THEN 'bad_id' WHEN c <> car_id THEN 'car_mismatch' WHEN p <> project_name THEN 'project_mismatch' END AS reason,
  car_id || '/' || strftime(logged_at, '%Y%m') || '/' || strftime(logged_at, '%dT%H%M%S') || '/' || lpad(sequence::VARCHAR, 4, '0') AS rel FROM r)
SELECT drive_id, segment_id, sequence::INT AS sequence, reason,
  CASE WHEN reason IS NULL THEN s.path_prefix || '/' || x.cluster_id || '/perm/' || rel END AS perm_path,
  CASE WHEN reason IS NULL THEN '/perm/export/' || rel END AS perm_export,
  CASE WHEN reason IS NULL THEN '\\' || coalesce(s.smb_host, '') || '\perm/' || rel END AS perm_share,
  CASE WHEN reason IS NULL THEN s.path_prefix || '/' || x.cluster_id || '/output/' || rel END AS output_path,
  CASE WHEN reason IS NULL THEN s.path_prefix || '/' || x.cluster_id || '/resim/' || rel END AS resim_path,
  []::VARCHAR[] AS tags
FROM x LEFT JOIN storage_clusters s ON s.cluster_id = x.cluster_id
