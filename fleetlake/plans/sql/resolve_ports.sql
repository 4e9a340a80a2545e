-- Rack slot of every reader device path: exact rule of its station, else the longest matching pattern, else the port key or Unknown.
WITH d AS (SELECT DISTINCT reader_id, device_path FROM device_events),
k AS (SELECT *, regexp_extract(device_path, '((?:sas-phy|scsi-)[^/]*)', 1) AS comp,
  regexp_replace(reader_id, '-[^-]*$', '') AS host FROM d),
p AS (SELECT *, CASE WHEN comp = '' THEN split_part(host, '.', 1) || '_' || coalesce(string_split(device_path, '/')[5], '') || '_'
    || coalesce(string_split(device_path, '/')[6], '') ELSE regexp_replace(comp, '[-:.]', '_', 'g') END AS port_key FROM k)
SELECT reader_id, device_path, CASE WHEN comp = '' THEN 'usb' ELSE 'cartridge' END AS kind, port_key,
  coalesce(
    (SELECT arg_max(slot, rule_id) FROM port_rules r WHERE r.exact AND r.hostname = p.host AND r.pattern = p.port_key),
    (SELECT first(slot ORDER BY length(pattern) DESC, slot DESC) FROM port_rules r
      WHERE NOT r.exact AND r.hostname = p.host AND p.port_key GLOB r.pattern),
    CASE WHEN comp = '' THEN 'Unknown' ELSE port_key END) AS slot
FROM p
