-- Largest seconds since update by host (50 smallest), port (5 smallest), then device, mount, status and ingest state (5 largest each).
WITH r AS (SELECT *, floor((epoch_ms(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_ms(updated_at)) / 1000.0)::BIGINT AS us FROM readers),
l1 AS (SELECT hostname FROM r WHERE hostname IS NOT NULL GROUP BY hostname
  QUALIFY row_number() OVER (ORDER BY hostname) <= 50),
l2 AS (SELECT hostname, port FROM r JOIN l1 USING (hostname) WHERE port IS NOT NULL GROUP BY hostname, port
  QUALIFY row_number() OVER (PARTITION BY hostname ORDER BY port) <= 5),
l3 AS (SELECT hostname, port, device FROM r JOIN l2 USING (hostname, port) WHERE device IS NOT NULL GROUP BY hostname, port, device
  QUALIFY row_number() OVER (PARTITION BY hostname, port ORDER BY max(us) DESC, device) <= 5),
l4 AS (SELECT hostname, port, device, mount FROM r JOIN l3 USING (hostname, port, device) WHERE mount IS NOT NULL GROUP BY hostname, port, device, mount
  QUALIFY row_number() OVER (PARTITION BY hostname, port, device ORDER BY max(us) DESC, mount) <= 5),
l5 AS (SELECT hostname, port, device, mount, status FROM r JOIN l4 USING (hostname, port, device, mount) WHERE status IS NOT NULL GROUP BY hostname, port, device, mount, status
  QUALIFY row_number() OVER (PARTITION BY hostname, port, device, mount ORDER BY max(us) DESC, status) <= 5)
SELECT hostname, port, device, mount, status, ingest_state, max(us) AS updated_since FROM r JOIN l5 USING (hostname, port, device, mount, status) WHERE ingest_state IS NOT NULL GROUP BY hostname, port, device, mount, status, ingest_state
  QUALIFY row_number() OVER (PARTITION BY hostname, port, device, mount, status ORDER BY max(us) DESC, ingest_state) <= 5
