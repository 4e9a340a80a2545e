-- Raw target paths used by more than one current drive.
WITH d AS (SELECT * FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1)
SELECT target_path, count(*)::BIGINT AS drives, list_sort(list(drive_id)) AS drive_ids FROM d
WHERE target_path IS NOT NULL GROUP BY target_path HAVING count(*) > 1
