-- Per device root: the car named by its greatest car log file and the log area to copy to.
WITH roots AS (SELECT DISTINCT root FROM file_entries),
cars AS (SELECT root, max(name) AS f FROM file_entries WHERE NOT is_dir AND parent = root AND regexp_matches(name, '[A-Z]{4}[0-9]{3}_([A-Z]{3}[0-9]{3})(\s*).txt$') GROUP BY root),
raw AS (SELECT path_prefix || '/' || cluster_id || '/raw' AS m FROM storage_clusters WHERE cluster_id = 'nlx-cl01')
SELECT r.root, regexp_extract(c.f, '[A-Z]{4}[0-9]{3}_([A-Z]{3}[0-9]{3})(\s*).txt$', 1) AS car, CASE WHEN c.f IS NULL THEN 'no_car' ELSE 'ok' END AS status,
  CASE WHEN c.f IS NOT NULL THEN (SELECT m FROM raw) || '/' || regexp_extract(c.f, '[A-Z]{4}[0-9]{3}_([A-Z]{3}[0-9]{3})(\s*).txt$', 1) || '/melco/LOG_20250101T000000' END AS target
FROM roots r LEFT JOIN cars c USING (root)
