-- Twenty tags carried by most current drives; a drive counts once per tag.
WITH d AS (SELECT * FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1),
t AS (SELECT DISTINCT drive_id, unnest(tags) AS tag FROM d)
SELECT tag, count(*)::BIGINT AS drive_count FROM t WHERE tag IS NOT NULL GROUP BY tag
ORDER BY drive_count DESC, tag LIMIT 20
