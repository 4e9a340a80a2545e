-- Patch requests, each against the current drive: unknown, invalid value, or the new size and duration stamped.
WITH d AS (SELECT * FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1),
r AS (SELECT r.*, d.drive_id IS NOT NULL AS found, d.size AS old_size, d.ingest_duration AS old_duration
  FROM change_requests r LEFT JOIN d ON d.drive_id = r.doc_id WHERE r.entity = 'drive' AND r.op = 'patch'),
o AS (SELECT r.*, CASE WHEN NOT found THEN 'not_found'
  WHEN (fields['size'] IS NOT NULL AND TRY_CAST(fields['size'] AS BIGINT) IS NULL)
    OR (fields['ingest_duration'] IS NOT NULL AND TRY_CAST(fields['ingest_duration'] AS INTEGER) IS NULL) THEN 'invalid'
  ELSE 'ok' END AS outcome FROM r)
SELECT seq, doc_id, outcome,
  CASE WHEN outcome = 'ok' THEN CASE WHEN list_contains(map_keys(fields), 'size') THEN TRY_CAST(fields['size'] AS BIGINT)
    ELSE old_size END END AS size,
  CASE WHEN outcome = 'ok' THEN CASE WHEN list_contains(map_keys(fields), 'ingest_duration')
    THEN TRY_CAST(fields['ingest_duration'] AS INTEGER) ELSE old_duration END END AS ingest_duration,
  CASE WHEN outcome = 'ok' THEN requested_at END AS updated_at
FROM o
