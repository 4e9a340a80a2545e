-- Copy runs of each reader with the cartridge last added to it and the megabytes that reached the targets.
WITH c AS (SELECT reader_id, seq, ts, action FROM device_events WHERE action IN ('copy_start', 'copy_done', 'copy_failed')),
n AS (SELECT *, lead(action) OVER (PARTITION BY reader_id ORDER BY seq) AS na, lead(ts) OVER (PARTITION BY reader_id ORDER BY seq) AS nt FROM c),
r AS (SELECT reader_id, seq AS start_seq, ts AS start, CASE WHEN na IN ('copy_done', 'copy_failed') THEN nt END AS stop,
  CASE WHEN na IN ('copy_done', 'copy_failed') THEN replace(na, 'copy_', '') END AS outcome FROM n WHERE action = 'copy_start'),
m AS (SELECT reader_id, seq, action FROM device_events WHERE action IN ('add', 'remove')),
a AS (SELECT r.*, CASE WHEN m.action = 'add' THEN m.seq END AS added FROM r ASOF LEFT JOIN m ON r.reader_id = m.reader_id AND r.start_seq >= m.seq),
k AS (SELECT event_seq, coalesce(string_agg(serial, '-' ORDER BY role, disk, serial), 'NONE') AS serial
  FROM (SELECT DISTINCT event_seq, role::VARCHAR AS role, disk, nullif(trim(serial), '') AS serial FROM disks) GROUP BY event_seq),
b AS (SELECT run_seq, ceil(sum(bytes) / 1048576)::BIGINT AS size_mb
  FROM (SELECT run_seq, element, max(bytes) AS bytes FROM run_items GROUP BY ALL) GROUP BY run_seq)
SELECT a.reader_id, start, stop, outcome, x.hostname AS station, x.port, k.serial, b.size_mb,
  concat_ws(':', strftime(start, '%Y%m%d-%H%M'), coalesce(strftime(stop, '%Y%m%d-%H%M'), ''), coalesce(x.hostname, ''),
    coalesce(x.port, ''), coalesce(k.serial, ''), coalesce(b.size_mb::VARCHAR, '')) AS record
FROM a JOIN readers x ON x.reader_id = a.reader_id LEFT JOIN k ON k.event_seq = a.added LEFT JOIN b ON b.run_seq = a.start_seq
