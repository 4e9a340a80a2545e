-- Current drives whose stored cluster differs from their ring placement.
WITH c AS (SELECT cluster_id, round(160 * weight::DOUBLE)::INT AS n FROM storage_clusters WHERE available AND weight > 0),
p AS (SELECT h, min(cluster_id) AS cluster_id FROM (SELECT cluster_id, ('0x' || substr(md5(cluster_id || '-' || i::VARCHAR), 1, 15))::BIGINT AS h
  FROM c, range(c.n) t(i)) GROUP BY h),
d AS (SELECT * FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1),
k AS (SELECT drive_id, cluster_id AS from_cluster, size, ('0x' || substr(md5(drive_id), 1, 15))::BIGINT AS kh FROM d),
t AS (SELECT *, coalesce((SELECT arg_min(cluster_id, h) FROM p WHERE p.h >= k.kh), (SELECT arg_min(cluster_id, h) FROM p)) AS to_cluster FROM k)
SELECT drive_id, from_cluster, to_cluster, size FROM t WHERE from_cluster IS DISTINCT FROM to_cluster
