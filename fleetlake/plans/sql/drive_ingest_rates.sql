-- Bytes per second of each current drive, null when the duration is 0.
SELECT drive_id, CASE WHEN ingest_duration = 0 THEN NULL ELSE size::DOUBLE / ingest_duration END AS rate
FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1
