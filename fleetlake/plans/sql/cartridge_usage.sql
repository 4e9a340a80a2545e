-- Usage of every cartridge in GB, unknown as null and shown as '--', else with three decimals.
SELECT cartridge_id, CASE WHEN usage <> -1 THEN usage END AS usage_gb,
  CASE WHEN usage = -1 THEN '--' ELSE printf('%.3f', usage) END AS usage_label FROM cartridges
