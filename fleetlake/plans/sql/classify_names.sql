-- Kind and parts of every listed name: version, sensor, segment, drive (directories only) or other.
WITH e AS (SELECT parent, name, bool_or(is_dir) AS is_dir, max(size) AS size, max(digest) AS digest FROM file_entries GROUP BY parent, name),
s AS (SELECT *, CASE WHEN is_dir OR NOT contains(name, '.') THEN name ELSE regexp_replace(name, '\.[^.]*$', '') END AS stem FROM e),
v AS (SELECT s.*,
  regexp_extract(stem, '^((([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})-([0-9]{8}T[0-9]{6}))_([A-Z]{2,4}))_([0-9]{4})$', ['sid', 'gid', 'p', 'c', 't1', 't2', 'ty', 'ver']) AS vv,
  regexp_extract(stem, '^(([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})-([0-9]{8}T[0-9]{6}))_([A-Z]{2,4})$', ['gid', 'p', 'c', 't1', 't2', 'ty']) AS ss,
  regexp_extract(stem, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})-([0-9]{8}T[0-9]{6})$', ['p', 'c', 't1', 't2']) AS gg,
  regexp_extract(name, '^([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})', ['p', 'c', 't1']) AS dd FROM s),
k AS (SELECT v.*,
  CASE WHEN vv.sid <> '' AND try_strptime(vv.t1, '%Y%m%dT%H%M%S') IS NOT NULL AND try_strptime(vv.t2, '%Y%m%dT%H%M%S') IS NOT NULL THEN 'version'
       WHEN ss.gid <> '' AND try_strptime(ss.t1, '%Y%m%dT%H%M%S') IS NOT NULL AND try_strptime(ss.t2, '%Y%m%dT%H%M%S') IS NOT NULL THEN 'sensor'
       WHEN gg.p <> '' AND try_strptime(gg.t1, '%Y%m%dT%H%M%S') IS NOT NULL AND try_strptime(gg.t2, '%Y%m%dT%H%M%S') IS NOT NULL THEN 'segment'
       WHEN is_dir AND dd.p <> '' AND try_strptime(dd.t1, '%Y%m%dT%H%M%S') IS NOT NULL THEN 'drive' ELSE 'other' END AS kind FROM v)
SELECT parent, name, kind,
  CASE kind WHEN 'version' THEN vv.p WHEN 'sensor' THEN ss.p WHEN 'segment' THEN gg.p WHEN 'drive' THEN dd.p END AS project,
  CASE kind WHEN 'version' THEN vv.c WHEN 'sensor' THEN ss.c WHEN 'segment' THEN gg.c WHEN 'drive' THEN dd.c END AS car,
  try_strptime(CASE kind WHEN 'version' THEN vv.t1 WHEN 'sensor' THEN ss.t1 WHEN 'segment' THEN gg.t1 WHEN 'drive' THEN dd.t1 END,
    '%Y%m%dT%H%M%S') AS start_ts,
  try_strptime(CASE kind WHEN 'version' THEN vv.t2 WHEN 'sensor' THEN ss.t2 WHEN 'segment' THEN gg.t2 END, '%Y%m%dT%H%M%S') AS end_ts,
  CASE kind WHEN 'version' THEN vv.ty WHEN 'sensor' THEN ss.ty END AS sensor_type,
  CASE kind WHEN 'version' THEN vv.ver END AS version,
  CASE kind WHEN 'version' THEN vv.sid WHEN 'sensor' THEN ss.gid END AS parent_id
FROM k
