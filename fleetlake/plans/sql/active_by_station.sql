-- Copying drives at the ten stations with the most of them.
WITH d AS (SELECT * FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1), w AS (SELECT * FROM d WHERE updated_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND updated_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 365 DAY), c AS (SELECT * FROM w WHERE state = 'copying')
SELECT ingest_station, count(*)::BIGINT AS drive_count FROM c WHERE ingest_station IS NOT NULL
GROUP BY ingest_station ORDER BY drive_count DESC, ingest_station LIMIT 10
