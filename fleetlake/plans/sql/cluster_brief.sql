-- Mean weight of the five heaviest clusters, by availability.
WITH k AS (SELECT cluster_id, avg(weight::DOUBLE) AS m FROM storage_clusters GROUP BY 1 ORDER BY m DESC, cluster_id LIMIT 5)
SELECT cluster_id, available, avg(weight::DOUBLE) AS avg_weight FROM storage_clusters
WHERE cluster_id IN (SELECT cluster_id FROM k) GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY avg_weight DESC, available) <= 5
