-- Current drives logged in March 2024 as seen from UTC+1.
WITH d AS (SELECT * FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1)
SELECT drive_id, logged_at FROM d
WHERE logged_at >= TIMESTAMPTZ '2024-03-01 00:00:00+01' AND logged_at < TIMESTAMPTZ '2024-04-01 00:00:00+01'
