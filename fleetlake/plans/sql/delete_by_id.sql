-- Delete requests for drives and sensor versions with the number of rows each removes.
WITH c AS (SELECT 'drive' AS entity, drive_id AS doc_id, count(*) AS n FROM drives GROUP BY 2
  UNION ALL SELECT 'sensor_version', sensorversion_id, count(*) FROM sensor_versions GROUP BY 2)
SELECT r.seq, r.entity, r.doc_id, CASE WHEN c.n IS NULL THEN 'not_found' ELSE 'ok' END AS outcome,
  coalesce(c.n, 0)::BIGINT AS rows_removed
FROM change_requests r LEFT JOIN c ON c.entity = r.entity AND c.doc_id = r.doc_id
WHERE r.op = 'delete' AND r.entity IN ('drive', 'sensor_version')
