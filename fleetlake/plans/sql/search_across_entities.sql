-- Rows of all four catalogue tables stored on cluster nlx-cl01.
SELECT 'drive' AS entity, drive_id AS doc_id, updated_at FROM drives WHERE cluster_id = 'nlx-cl01'
UNION ALL SELECT 'segment', segment_id, updated_at FROM segments WHERE cluster_id = 'nlx-cl01'
UNION ALL SELECT 'sensor', sensor_id, updated_at FROM sensors WHERE cluster_id = 'nlx-cl01'
