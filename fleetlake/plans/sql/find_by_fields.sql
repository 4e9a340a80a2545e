-- Current drives of project Z4 in state copied with extra catalog_sw_version 1.0.
WITH d AS (SELECT * FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1)
SELECT drive_id, car_id, updated_at FROM d
WHERE project_name = 'Z4' AND state = 'copied' AND extra['catalog_sw_version'] = '1.0'
