-- Drives, files and bytes of current drives updated in the 365 days up to 2025-01-01.
WITH d AS (SELECT * FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1), w AS (SELECT * FROM d WHERE updated_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND updated_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 365 DAY)
SELECT count(*)::BIGINT AS drive_count, coalesce(sum(file_count), 0)::BIGINT AS file_count,
       coalesce(sum(size), 0)::BIGINT AS total_size FROM w
