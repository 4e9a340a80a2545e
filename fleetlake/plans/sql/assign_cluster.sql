-- Each drive id on the first ring point at or above its hash, wrapping to the smallest point.
WITH c AS (SELECT cluster_id, round(160 * weight::DOUBLE)::INT AS n FROM storage_clusters WHERE available AND weight > 0),
p AS (SELECT h, min(cluster_id) AS cluster_id FROM (SELECT cluster_id, ('0x' || substr(md5(cluster_id || '-' || i::VARCHAR), 1, 15))::BIGINT AS h
  FROM c, range(c.n) t(i)) GROUP BY h),
k AS (SELECT DISTINCT drive_id, ('0x' || substr(md5(drive_id), 1, 15))::BIGINT AS key_hash FROM drives)
SELECT drive_id, key_hash, coalesce((SELECT arg_min(cluster_id, h) FROM p WHERE p.h >= k.key_hash),
  (SELECT arg_min(cluster_id, h) FROM p)) AS cluster_id FROM k
