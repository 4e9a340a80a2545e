-- Clusters after enable, disable and re-weight requests in order; unknown ids and bad weights change nothing.
WITH r AS (SELECT c.*, TRY_CAST(c.fields['weight'] AS DOUBLE) AS w FROM change_requests c
  WHERE c.entity = 'cluster' AND c.doc_id IN (SELECT cluster_id FROM storage_clusters)),
ok AS (SELECT * FROM r WHERE op IN ('enable', 'disable') OR (op = 'set_weight' AND w IS NOT NULL AND isfinite(w) AND w >= 0)),
a AS (SELECT doc_id, arg_max(op = 'enable', seq) FILTER (WHERE op IN ('enable', 'disable')) AS av,
  arg_max(w, seq) FILTER (WHERE op = 'set_weight') AS wt, count(*) AS n FROM ok GROUP BY doc_id)
SELECT s.cluster_id, coalesce(a.av, s.available) AS available, coalesce(a.wt::FLOAT, s.weight) AS weight,
  coalesce(a.n, 0)::BIGINT AS applied FROM storage_clusters s LEFT JOIN a ON a.doc_id = s.cluster_id
