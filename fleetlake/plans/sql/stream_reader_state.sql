-- Each reader's state after its device events in seq order, starting from its stored row.
WITH RECURSIVE e AS (SELECT d.*, row_number() OVER (PARTITION BY d.reader_id ORDER BY d.seq) AS n FROM device_events d),
i AS (SELECT DISTINCT e.reader_id, coalesce(r.status, 'empty') AS status, coalesce(r.ingest_state, 'idle') AS ingest_state,
  r.mount_state FROM e LEFT JOIN readers r ON r.reader_id = e.reader_id),
s AS (SELECT reader_id, status, ingest_state, mount_state, NULL::BIGINT AS last_seq, 0 AS n FROM i
  UNION ALL
  SELECT s.reader_id,
    CASE WHEN e.action IN ('add', 'remove') THEN 'empty' WHEN e.action = 'healthy' THEN 'active'
      WHEN e.action = 'fault' THEN 'inactive' ELSE s.status END,
    CASE WHEN e.action = 'add' THEN 'idle' WHEN e.action IN ('fault', 'copy_failed') THEN 'failed'
      WHEN e.action = 'copy_start' THEN 'processing' WHEN e.action = 'copy_done' THEN 'processed'
      WHEN e.action = 'remove' AND s.ingest_state = 'processed' THEN 'idle' ELSE s.ingest_state END,
    coalesce(e.mount_state, s.mount_state), e.seq, e.n
  FROM s JOIN e ON e.reader_id = s.reader_id AND e.n = s.n + 1)
SELECT reader_id, status, ingest_state, mount_state, last_seq FROM s
QUALIFY row_number() OVER (PARTITION BY reader_id ORDER BY n DESC) = 1
