-- Current drives carrying the exact tag raw, with how many elements match.
WITH d AS (SELECT * FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1)
SELECT drive_id, len(list_filter(tags, lambda x: x = 'raw'))::INT AS matches FROM d
WHERE len(list_filter(tags, lambda x: x = 'raw')) > 0
