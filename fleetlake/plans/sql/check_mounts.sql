-- Whether each current drive's target starts with the mount point of an available cluster.
WITH d AS (SELECT * FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1), m AS (SELECT path_prefix || '/' || cluster_id AS mount FROM storage_clusters WHERE available)
SELECT drive_id, target_path, EXISTS (SELECT 1 FROM m WHERE starts_with(d.target_path, m.mount)) AS mounted FROM d
