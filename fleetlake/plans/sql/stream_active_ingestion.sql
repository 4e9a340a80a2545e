-- Copying drives by the five smallest clusters, then their five busiest stations, over all time.
WITH d AS (SELECT * FROM (SELECT * FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1) WHERE state = 'copying'),
c AS (SELECT cluster_id, count(*) AS cluster_count FROM d WHERE cluster_id IS NOT NULL GROUP BY cluster_id ORDER BY cluster_id LIMIT 5),
s AS (SELECT d.cluster_id, d.ingest_station, count(*) AS drive_count FROM d JOIN c USING (cluster_id)
  WHERE d.ingest_station IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY d.cluster_id ORDER BY count(*) DESC, d.ingest_station) <= 5)
SELECT s.cluster_id, s.ingest_station, s.drive_count::BIGINT AS drive_count, c.cluster_count::BIGINT AS cluster_count
FROM s JOIN c USING (cluster_id)
