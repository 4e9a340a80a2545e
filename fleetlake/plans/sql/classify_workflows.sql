-- Sensor-file ingest when the cartridge's ingest folder holds entries, else sensor egest.
WITH e AS (SELECT DISTINCT root, parent, name FROM file_entries),
c AS (SELECT DISTINCT cartridge_id FROM cartridges),
n AS (SELECT c.cartridge_id, count(e.name) AS entry_count FROM c LEFT JOIN e
  ON ends_with(e.root, '/' || c.cartridge_id) AND e.parent = e.root || '/flc_ingest' GROUP BY c.cartridge_id)
SELECT cartridge_id, CASE WHEN entry_count > 0 THEN 'FLC_INGEST' ELSE 'FLC_EGEST' END AS workflow,
  entry_count::BIGINT AS entry_count FROM n
