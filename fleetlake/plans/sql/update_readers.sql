-- Reader changes in order per reader; an emptied, processed reader falls back to idle unless the change set its state.
WITH RECURSIVE r AS (SELECT * FROM readers),
q AS (SELECT c.*, row_number() OVER (PARTITION BY c.doc_id ORDER BY c.seq) AS n FROM change_requests c
  WHERE c.entity = 'reader' AND c.op = 'update_reader' AND c.doc_id IN (SELECT reader_id FROM r)),
s AS (SELECT reader_id, status, ingest_state, mount_state, message, 0 AS n FROM r
  UNION ALL
  SELECT s.reader_id, CASE WHEN list_contains(map_keys(q.fields), 'status') THEN q.fields['status'] ELSE s.status END, CASE WHEN NOT list_contains(map_keys(q.fields), 'ingest_state') AND (CASE WHEN list_contains(map_keys(q.fields), 'status') THEN q.fields['status'] ELSE s.status END) = 'empty' AND (CASE WHEN list_contains(map_keys(q.fields), 'ingest_state') THEN q.fields['ingest_state'] ELSE s.ingest_state END) = 'processed' THEN 'idle' ELSE CASE WHEN list_contains(map_keys(q.fields), 'ingest_state') THEN q.fields['ingest_state'] ELSE s.ingest_state END END, CASE WHEN list_contains(map_keys(q.fields), 'mount_state') THEN q.fields['mount_state'] ELSE s.mount_state END, CASE WHEN list_contains(map_keys(q.fields), 'message') THEN q.fields['message'] ELSE s.message END, q.n
  FROM s JOIN q ON q.doc_id = s.reader_id AND q.n = s.n + 1)
SELECT reader_id, status, ingest_state, mount_state, message FROM s QUALIFY row_number() OVER (PARTITION BY reader_id ORDER BY n DESC) = 1
