-- Errors of the hour before 2024-12-30 and the busiest cartridge's entries of the week before.
WITH j AS (SELECT *, extra['cartridge_id'] AS cartridge_id FROM journal),
c AS (SELECT cartridge_id FROM j WHERE cartridge_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, cartridge_id LIMIT 1)
SELECT 'error' AS kind, updated_at, log_level, message, cartridge_id FROM j WHERE log_level = 'ERROR'
  AND updated_at >= TIMESTAMPTZ '2024-12-29 23:00:00+00' AND updated_at < TIMESTAMPTZ '2024-12-30 00:00:00+00'
UNION ALL
SELECT 'cartridge', updated_at, log_level, message, cartridge_id FROM j WHERE cartridge_id = (SELECT cartridge_id FROM c)
  AND updated_at >= TIMESTAMPTZ '2024-12-23 00:00:00+00' AND updated_at < TIMESTAMPTZ '2024-12-30 00:00:00+00'
