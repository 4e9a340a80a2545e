-- Outcome of every drive request in order: gone after an earlier delete, unknown op, protected field or bad value.
WITH d AS (SELECT * FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1),
r AS (SELECT * FROM change_requests WHERE entity = 'drive'),
del AS (SELECT doc_id, min(seq) AS first_delete FROM r WHERE op = 'delete' GROUP BY doc_id),
j AS (SELECT r.*, d.drive_id IS NOT NULL AND (del.first_delete IS NULL OR r.seq <= del.first_delete) AS alive
  FROM r LEFT JOIN d ON d.drive_id = r.doc_id LEFT JOIN del ON del.doc_id = r.doc_id)
SELECT seq, doc_id, op, CASE WHEN NOT alive THEN 'not_found'
  WHEN op NOT IN ('patch', 'set_fields', 'remove_field', 'add_tags', 'remove_tags', 'set_state', 'delete') THEN 'invalid'
  WHEN op IN ('set_fields', 'remove_field') AND len(list_filter(map_keys(fields), lambda k: list_contains(['drive_id', 'car_id', 'project_name', 'cluster_id', 'logged_at', 'updated_at', 'nfs_host', 'smb_host', 'smb_share', 'source_path', 'target_path', 'state', 'tags', 'size', 'file_count', 'ingest_duration'], k))) > 0
    THEN 'protected'
  WHEN (op = 'set_state' AND (fields['state'] IS NULL OR fields['state'] NOT IN ('created', 'copying', 'copy_failed', 'copied',
      'processing', 'processing_failed', 'processed', 'verified', 'keep', 'deleted')))
    OR (op = 'patch' AND ((fields['size'] IS NOT NULL AND TRY_CAST(fields['size'] AS BIGINT) IS NULL)
      OR (fields['file_count'] IS NOT NULL AND TRY_CAST(fields['file_count'] AS INTEGER) IS NULL)
      OR (fields['ingest_duration'] IS NOT NULL AND TRY_CAST(fields['ingest_duration'] AS INTEGER) IS NULL)
      OR (fields['logged_at'] IS NOT NULL AND TRY_CAST(fields['logged_at'] AS TIMESTAMPTZ) IS NULL)
      OR (fields['updated_at'] IS NOT NULL AND TRY_CAST(fields['updated_at'] AS TIMESTAMPTZ) IS NULL))) THEN 'invalid'
  ELSE 'ok' END AS outcome
FROM j
