-- Per table and unsuffixed extra key: bigint, double or string judged from all its values.
WITH x AS (SELECT 'drives' AS table_name, unnest(map_keys(extra)) AS k, unnest(map_values(extra)) AS v FROM drives
  UNION ALL SELECT 'segments', unnest(map_keys(extra)), unnest(map_values(extra)) FROM segments
  UNION ALL SELECT 'journal', unnest(map_keys(extra)), unnest(map_values(extra)) FROM journal),
y AS (SELECT * FROM x WHERE NOT regexp_matches(k, '_(long|integer|int|short|byte|float|double|date|boolean|bool|keyword|kw|text)$'))
SELECT table_name, k AS key,
  CASE WHEN bool_and(v IS NULL OR (regexp_matches(v, '^[+-]?[0-9]+$') AND TRY_CAST(v AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(v IS NULL OR (regexp_matches(v, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         AND isfinite(TRY_CAST(v AS DOUBLE)))) THEN 'double' ELSE 'string' END AS inferred_type,
  count(v)::BIGINT AS "values", count(DISTINCT v)::BIGINT AS distinct_values
FROM y GROUP BY table_name, k
