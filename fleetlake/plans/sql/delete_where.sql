-- Drive and segment rows before, deleted and after removing cluster nlx-cl04.
SELECT 'drives' AS table_name, count(*)::BIGINT AS rows_before, count(*) FILTER (WHERE cluster_id = 'nlx-cl04')::BIGINT AS rows_deleted,
  (count(*) - count(*) FILTER (WHERE cluster_id = 'nlx-cl04'))::BIGINT AS rows_after FROM drives
UNION ALL
SELECT 'segments', count(*), count(*) FILTER (WHERE cluster_id = 'nlx-cl04'),
  count(*) - count(*) FILTER (WHERE cluster_id = 'nlx-cl04') FROM segments
