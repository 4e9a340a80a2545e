-- Bytes of the files directly in every directory and its number of entries (directories included).
WITH e AS (SELECT parent, name, bool_or(is_dir) AS is_dir, max(size) AS size, max(digest) AS digest FROM file_entries GROUP BY parent, name),
p AS (SELECT parent AS path FROM e UNION SELECT parent || '/' || name FROM e WHERE is_dir)
SELECT p.path, coalesce(sum(e.size) FILTER (WHERE NOT e.is_dir), 0)::BIGINT AS size, count(e.name)::BIGINT AS file_count
FROM p LEFT JOIN e ON e.parent = p.path GROUP BY p.path
