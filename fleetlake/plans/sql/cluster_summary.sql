-- Latest update per cluster (5 smallest ids), then availability, weight and hosts (5 latest each).
WITH l1 AS (SELECT cluster_id FROM storage_clusters WHERE cluster_id IS NOT NULL GROUP BY cluster_id
  QUALIFY row_number() OVER (ORDER BY cluster_id) <= 5),
l2 AS (SELECT cluster_id, available FROM storage_clusters JOIN l1 USING (cluster_id) WHERE available IS NOT NULL GROUP BY cluster_id, available
  QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY max(updated_at) DESC, available) <= 5),
l3 AS (SELECT cluster_id, available, weight FROM storage_clusters JOIN l2 USING (cluster_id, available) WHERE weight IS NOT NULL GROUP BY cluster_id, available, weight
  QUALIFY row_number() OVER (PARTITION BY cluster_id, available ORDER BY max(updated_at) DESC, weight) <= 5),
l4 AS (SELECT cluster_id, available, weight, nfs_host FROM storage_clusters JOIN l3 USING (cluster_id, available, weight) WHERE nfs_host IS NOT NULL GROUP BY cluster_id, available, weight, nfs_host
  QUALIFY row_number() OVER (PARTITION BY cluster_id, available, weight ORDER BY max(updated_at) DESC, nfs_host) <= 5)
SELECT cluster_id, available, weight, nfs_host, smb_host, max(updated_at) AS updated_at FROM storage_clusters JOIN l4 USING (cluster_id, available, weight, nfs_host) WHERE smb_host IS NOT NULL GROUP BY cluster_id, available, weight, nfs_host, smb_host
  QUALIFY row_number() OVER (PARTITION BY cluster_id, available, weight, nfs_host ORDER BY max(updated_at) DESC, smb_host) <= 5
