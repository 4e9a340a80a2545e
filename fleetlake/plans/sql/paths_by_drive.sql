-- Raw file paths of January 2024 segments, first 5000 by drive and path, listed per drive.
WITH d AS (SELECT * FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1), r AS (SELECT s.drive_id, d.target_path || '/' || s.segment_id || '.vpcap' AS path FROM segments s JOIN d USING (drive_id)
  WHERE s.started_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND s.started_at < TIMESTAMPTZ '2024-02-01 00:00:00+00'
  ORDER BY s.drive_id, path LIMIT 5000)
SELECT drive_id, list_sort(list(path)) AS paths FROM r GROUP BY drive_id
