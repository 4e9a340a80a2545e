-- Version rows replayed as inserts: the first per id is inserted, later ones conflict.
SELECT sensorversion_id, updated_at, month,
  CASE WHEN row_number() OVER (PARTITION BY sensorversion_id ORDER BY updated_at, month) = 1 THEN 'inserted' ELSE 'conflict' END AS outcome
FROM sensor_versions
