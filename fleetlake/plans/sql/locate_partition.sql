-- Month partition of each sensor version id; ambiguous when it is stored more than once.
SELECT sensorversion_id, count(*)::BIGINT AS rows,
  CASE WHEN count(*) = 1 THEN min(month) END AS month,
  CASE WHEN count(*) = 1 THEN 'ok' ELSE 'ambiguous' END AS status
FROM sensor_versions GROUP BY sensorversion_id
