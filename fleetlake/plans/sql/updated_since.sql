-- Whole seconds from each reader, cartridge and cluster update to 2025-01-01 UTC.
SELECT 'readers' AS table_name, reader_id AS doc_id, updated_at,
  floor((epoch_ms(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_ms(updated_at)) / 1000.0)::BIGINT AS updated_since FROM readers
UNION ALL SELECT 'cartridges', cartridge_id, updated_at,
  floor((epoch_ms(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_ms(updated_at)) / 1000.0)::BIGINT FROM cartridges
UNION ALL SELECT 'storage_clusters', cluster_id, updated_at,
  floor((epoch_ms(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_ms(updated_at)) / 1000.0)::BIGINT FROM storage_clusters
