-- Copying drives on the five clusters with the smallest ids.
WITH d AS (SELECT * FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1), w AS (SELECT * FROM d WHERE updated_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND updated_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 365 DAY), c AS (SELECT * FROM w WHERE state = 'copying')
SELECT cluster_id, count(*)::BIGINT AS drive_count FROM c WHERE cluster_id IS NOT NULL
GROUP BY cluster_id ORDER BY cluster_id LIMIT 5
