-- Elements of each run by their last try; what was open when space ran out is no error.
WITH t AS (SELECT DISTINCT ON (item_id) * FROM run_items),
l AS (SELECT run_seq, mode, element, arg_max(status, item_id) AS status, count(*) FILTER (WHERE status = 'failed') AS failures FROM t GROUP BY ALL),
s AS (SELECT l.*, status = 'no_space' OR (status = 'failed' AND failures < 3 AND EXISTS (
    SELECT 1 FROM t WHERE t.run_seq = l.run_seq AND t.status = 'no_space')) AS left_open FROM l),
c AS (SELECT run_seq, mode, count(*) AS total, count(*) FILTER (WHERE status = 'copied') AS processed,
  count(*) FILTER (WHERE status IN ('failed', 'bad_name') AND NOT left_open) AS errors, count(*) FILTER (WHERE left_open) AS open,
  coalesce(list(element ORDER BY element) FILTER (WHERE status IN ('failed', 'bad_name') AND NOT left_open), []) AS error_elements
  FROM s GROUP BY ALL)
SELECT *, CASE WHEN errors > 0 THEN 'failed' WHEN open > 0 THEN 'truncated' ELSE 'passed' END AS verdict FROM c
