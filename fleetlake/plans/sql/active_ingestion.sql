-- Copying drives: five clusters by id, then their five busiest stations.
WITH d AS (SELECT * FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1), w AS (SELECT * FROM d WHERE updated_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND updated_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 365 DAY), c AS (SELECT * FROM w WHERE state = 'copying'), k AS (SELECT cluster_id, count(*)::BIGINT AS cluster_count FROM c WHERE cluster_id IS NOT NULL
  GROUP BY cluster_id ORDER BY cluster_id LIMIT 5),
s AS (SELECT cluster_id, ingest_station, count(*)::BIGINT AS drive_count FROM c
  WHERE cluster_id IN (SELECT cluster_id FROM k) AND ingest_station IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY drive_count DESC, ingest_station) <= 5)
SELECT s.cluster_id, s.ingest_station, s.drive_count, k.cluster_count FROM s JOIN k USING (cluster_id)
