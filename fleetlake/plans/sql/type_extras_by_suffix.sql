-- Every drive extra with the type its key's suffix gives and the value converted to it.
WITH x AS (SELECT drive_id, unnest(map_keys(extra)) AS k, unnest(map_values(extra)) AS v FROM drives),
t AS (SELECT *, CASE WHEN ends_with(k, '_long') THEN 'bigint' WHEN ends_with(k, '_integer') OR ends_with(k, '_int') THEN 'int'
  WHEN ends_with(k, '_short') THEN 'smallint' WHEN ends_with(k, '_byte') THEN 'tinyint' WHEN ends_with(k, '_float') THEN 'float'
  WHEN ends_with(k, '_double') THEN 'double' WHEN ends_with(k, '_date') THEN 'timestamp'
  WHEN ends_with(k, '_boolean') OR ends_with(k, '_bool') THEN 'boolean' ELSE 'string' END AS spark_type FROM x)
SELECT drive_id, k AS key, spark_type,
  CASE spark_type WHEN 'bigint' THEN TRY_CAST(v AS BIGINT)::VARCHAR WHEN 'int' THEN TRY_CAST(v AS INTEGER)::VARCHAR
    WHEN 'smallint' THEN TRY_CAST(v AS SMALLINT)::VARCHAR WHEN 'tinyint' THEN TRY_CAST(v AS TINYINT)::VARCHAR
    WHEN 'float' THEN TRY_CAST(v AS FLOAT)::VARCHAR WHEN 'double' THEN TRY_CAST(v AS DOUBLE)::VARCHAR
    WHEN 'timestamp' THEN strftime(TRY_CAST(v AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
    WHEN 'boolean' THEN TRY_CAST(v AS BOOLEAN)::VARCHAR ELSE v END AS value_typed
FROM t
