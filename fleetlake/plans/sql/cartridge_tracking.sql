-- Seconds since each cartridge's last update with its labels and usage.
SELECT cartridge_id, workflow_type, ingest_station, slot, ingest_state,
  CASE WHEN usage = -1 THEN NULL ELSE usage END AS usage_gb,
  CASE WHEN usage = -1 THEN '--' ELSE printf('%.3f', usage) END AS usage_label,
  floor((epoch_ms(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_ms(updated_at)) / 1000)::BIGINT AS updated_since
FROM cartridges
