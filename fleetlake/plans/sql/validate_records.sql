-- Every drive, reader, cartridge and journal row with its first failing rule, null when valid.
SELECT 'drives' AS entity, drive_id AS doc_id, CASE WHEN drive_id IS NULL OR trim(drive_id) = '' THEN 'empty_id'
  WHEN state IS NULL OR state NOT IN ('created', 'copying', 'copy_failed', 'copied', 'processing', 'processing_failed',
    'processed', 'verified', 'keep', 'deleted')
    OR flc_state IS NULL OR flc_state NOT IN ('not_ready', 'ready', 'invalid_data', 'shipping', 'shipped', 'shipping_failed')
  THEN 'bad_enum' END AS reason FROM drives
UNION ALL SELECT 'readers', reader_id, CASE WHEN reader_id IS NULL OR trim(reader_id) = '' OR hostname IS NULL
    OR trim(hostname) = '' OR device IS NULL OR trim(device) = '' THEN 'empty_id'
  WHEN status IS NULL OR status NOT IN ('empty', 'active', 'inactive') OR ingest_state IS NULL
    OR ingest_state NOT IN ('idle', 'processing', 'failed', 'processed')
    OR (mount_state IS NOT NULL AND mount_state NOT IN ('mounted', 'unmounted')) THEN 'bad_enum' END FROM readers
UNION ALL SELECT 'cartridges', cartridge_id, CASE WHEN cartridge_id IS NULL OR trim(cartridge_id) = ''
    OR ingest_station IS NULL OR trim(ingest_station) = '' OR device IS NULL OR trim(device) = '' THEN 'empty_id'
  WHEN workflow_type IS NULL OR workflow_type NOT IN ('CAR', 'FLC_INGEST', 'FLC_EGEST') OR ingest_state IS NULL
    OR ingest_state NOT IN ('idle', 'processing', 'failed', 'processed') THEN 'bad_enum'
  WHEN isnan(usage) THEN 'bad_usage' END FROM cartridges
UNION ALL SELECT 'journal', NULL, CASE WHEN ingest_station IS NULL OR trim(ingest_station) = '' THEN 'empty_id'
  WHEN log_level IS NULL OR log_level NOT IN ('INFO', 'WARNING', 'ERROR', 'CRITICAL', 'DEBUG') THEN 'bad_enum' END FROM journal
