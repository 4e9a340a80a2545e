-- Version updates per id in order; the state after each request.
WITH v AS (SELECT * FROM sensor_versions QUALIFY row_number() OVER (PARTITION BY sensorversion_id ORDER BY updated_at DESC, month DESC) = 1),
r AS (SELECT r.seq, r.doc_id, r.fields['state'] AS s, map_contains(r.fields, 'state') AS has, v.state AS old, v.sensorversion_id IS NOT NULL AS found
  FROM change_requests r LEFT JOIN v ON v.sensorversion_id = r.doc_id WHERE r.entity = 'sensor_version' AND r.op = 'update_version'),
o AS (SELECT *, CASE WHEN NOT found THEN 'not_found' WHEN has AND (s IS NULL OR s NOT IN ('created','requested','started','failed','completed')) THEN 'invalid' ELSE 'ok' END AS outcome FROM r)
SELECT seq, doc_id, outcome, CASE WHEN found THEN coalesce(last_value(CASE WHEN outcome = 'ok' AND has THEN s END IGNORE NULLS)
  OVER (PARTITION BY doc_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), old) END AS state FROM o
