-- Drive rows by cluster (5 most), station within cluster (5 most), state within station (3 most).
WITH l1 AS (SELECT cluster_id FROM drives WHERE cluster_id IS NOT NULL GROUP BY cluster_id
  QUALIFY row_number() OVER (ORDER BY count(*) DESC, cluster_id) <= 5),
l2 AS (SELECT cluster_id, ingest_station FROM drives JOIN l1 USING (cluster_id) WHERE ingest_station IS NOT NULL
  GROUP BY cluster_id, ingest_station
  QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, ingest_station) <= 5)
SELECT cluster_id, ingest_station, state, count(*)::BIGINT AS value FROM drives JOIN l2 USING (cluster_id, ingest_station)
WHERE state IS NOT NULL GROUP BY cluster_id, ingest_station, state
QUALIFY row_number() OVER (PARTITION BY cluster_id, ingest_station ORDER BY count(*) DESC, state) <= 3
