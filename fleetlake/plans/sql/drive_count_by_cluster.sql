-- Five clusters with most current drives in the window, ties to the smaller id.
WITH d AS (SELECT * FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1), w AS (SELECT * FROM d WHERE updated_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND updated_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 365 DAY)
SELECT cluster_id, count(*)::BIGINT AS drive_count FROM w WHERE cluster_id IS NOT NULL
GROUP BY cluster_id ORDER BY drive_count DESC, cluster_id LIMIT 5
