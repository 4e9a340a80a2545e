-- Weekly buckets: the five clusters with most drives in each.
WITH d AS (SELECT * FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1), w AS (SELECT * FROM d WHERE updated_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND updated_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 365 DAY), b AS (SELECT *, date_trunc('week', updated_at AT TIME ZONE 'UTC') AS bucket, CASE WHEN ingest_duration = 0 THEN NULL ELSE size::DOUBLE / ingest_duration END AS rate FROM w)
SELECT bucket, cluster_id, count(*)::BIGINT AS drive_count FROM b WHERE cluster_id IS NOT NULL GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY bucket ORDER BY drive_count DESC, cluster_id) <= 5
