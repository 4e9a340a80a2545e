-- Top thousand cars by drives with files and bytes, plus a totals row over those cars.
WITH d AS (SELECT * FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1), w AS (SELECT * FROM d WHERE updated_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND updated_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 365 DAY), k AS (SELECT car_id, count(*)::BIGINT AS drive_count, coalesce(sum(file_count), 0)::BIGINT AS file_count,
  coalesce(sum(size), 0)::BIGINT AS total_size FROM w GROUP BY car_id ORDER BY drive_count DESC, car_id LIMIT 1000)
SELECT * FROM k UNION ALL
SELECT NULL, sum(drive_count)::BIGINT, sum(file_count)::BIGINT, sum(total_size)::BIGINT FROM k
