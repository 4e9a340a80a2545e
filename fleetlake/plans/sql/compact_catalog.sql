-- Ids stored more than once with their row count and the kept row's month and time.
SELECT 'drives' AS table_name, drive_id AS doc_id, count(*)::BIGINT AS rows,
  arg_max(month, (updated_at, month)) AS kept_month, max(updated_at) AS kept_updated_at
FROM drives GROUP BY drive_id HAVING count(*) > 1
UNION ALL
SELECT 'sensor_versions', sensorversion_id, count(*), arg_max(month, (updated_at, month)), max(updated_at)
FROM sensor_versions GROUP BY sensorversion_id HAVING count(*) > 1
